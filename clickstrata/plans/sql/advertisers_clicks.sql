-- What the advertisers' files hold, with the userId that each token stands for.
SELECT advertiserId, eventId, userId, adId, campaignId, country, device, clickTS, cost
FROM {{stored_clicks}} JOIN campaigns USING (campaignId)
WHERE advertiserId IS NOT NULL
