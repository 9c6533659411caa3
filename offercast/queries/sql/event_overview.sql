SELECT event, count(*) AS event_count, max(time) AS last_time,
       (row_number() OVER (ORDER BY count(*) DESC, event))::INTEGER AS place
FROM transcript
WHERE event IS NOT NULL
GROUP BY event
