WITH taken AS (SELECT event FROM transcript WHERE event IS DISTINCT FROM 'transaction')
SELECT event, count(*) AS event_count, count(*) / (SELECT count(*) FROM taken) AS share,
       count(*) / (SELECT nullif(count(*), 0) FROM taken WHERE event = 'offer received')
           AS per_receipt
FROM taken
WHERE event IS NOT NULL
GROUP BY event
