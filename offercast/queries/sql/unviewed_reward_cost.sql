SELECT id AS offer_id, count(seq) AS completions,
       count(seq) FILTER (views_so_far = 0) AS unviewed_completions,
       completions * reward::DOUBLE AS reward_paid,
       unviewed_completions * reward::DOUBLE AS reward_unviewed,
       unviewed_completions / nullif(completions, 0) AS unviewed_share
FROM portfolio LEFT JOIN episodes e ON e.offer_id = id AND event = 'offer completed'
GROUP BY id, reward
