SELECT
    userId,
    min(clickTS) OVER (PARTITION BY userId) AS firstClick,
    clickTS AS lastClick,
    count(*) OVER (PARTITION BY userId) AS clickCount,
    campaignId AS lastCampaignId,
    country AS lastCountry,
    device AS lastDevice
FROM {{stream_bronze_to_silver}}
WHERE userId IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userId ORDER BY clickTS DESC, topic DESC, partition DESC, "offset" DESC
) = 1
