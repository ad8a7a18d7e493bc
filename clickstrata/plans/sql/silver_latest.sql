SELECT * FROM {{stored_clicks}}
ORDER BY clickTS DESC, eventId, userId NULLS FIRST, adId NULLS FIRST, campaignId,
    country NULLS FIRST, device NULLS FIRST, eventTime, cost, clickDate, revenue
LIMIT 20
