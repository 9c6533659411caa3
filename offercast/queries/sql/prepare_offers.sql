SELECT id AS offer_id, reward, difficulty, if(isfinite(duration), duration, NULL) AS duration,
       if(list_contains(channels, 'social'), 1, 0) AS social,
       if(list_contains(channels, 'mobile'), 1, 0) AS mobile,
       if(offer_type = 'bogo', 1, 0) AS bogo
FROM portfolio
WHERE offer_type IS DISTINCT FROM 'informational'
