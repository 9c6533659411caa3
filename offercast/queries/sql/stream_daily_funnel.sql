SELECT floor(time / 24)::BIGINT AS day, offer_id, offer_type,
       count(*) FILTER (event = 'offer received') AS received,
       count(*) FILTER (event = 'offer viewed') AS viewed,
       count(*) FILTER (event = 'offer completed') AS completed
FROM decoded_events LEFT JOIN portfolio ON id = offer_id
WHERE event IN ('offer received', 'offer viewed', 'offer completed')
  AND time IS NOT NULL AND offer_id IS NOT NULL
GROUP BY ALL
