-- Each eventId's latest usable correction.
SELECT * FROM click_corrections, LATERAL {{typed_columns}}
WHERE eventId IS NOT NULL AND (
    change_type = 'delete'
    OR change_type = 'upsert' AND campaignId IS NOT NULL AND clickTS IS NOT NULL
        AND clickDate IS NOT NULL AND revenue IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY eventId ORDER BY issued_at DESC, correction_id DESC) = 1
