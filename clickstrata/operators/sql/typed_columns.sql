-- clickTS, clickDate and revenue of the enclosing row's eventTime and cost.
SELECT
    CASE
        WHEN regexp_matches(trim(eventTime), '^\d{4}-\d\d-\d\d[T ].*(Z|[+-]\d\d:\d\d)$')
            THEN make_timestamp(epoch_us(TRY_CAST(trim(eventTime) AS TIMESTAMPTZ)))
        WHEN regexp_matches(trim(eventTime), '^\d{4}-\d\d-\d\d')
            THEN TRY_CAST(trim(eventTime) AS TIMESTAMP)
    END AS clickTS,
    TRY_CAST(left(trim(eventTime), 10) AS DATE) AS clickDate,
    TRY_CAST(trim(cost) AS DOUBLE) AS revenue
