SELECT seq, r.person, r.offer_id, time, views, completions,
       CASE WHEN responded = 1 THEN 'responded' WHEN unviewed > 0 THEN 'completed_unviewed'
            WHEN completions > 0 THEN 'completed_interrupted' WHEN views > 0 THEN 'viewed_only'
            ELSE 'ignored' END AS path
FROM (SELECT max(seq) FILTER (event = 'offer received') AS seq, max(views_so_far) AS views,
             count(*) FILTER (event = 'offer completed') AS completions,
             count(*) FILTER (event = 'offer completed' AND views_so_far = 0) AS unviewed
      FROM episodes GROUP BY person, offer_id, episode)
JOIN label_receipts r USING (seq)
