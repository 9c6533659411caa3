SELECT event, payload_keys, count(*) AS row_count, count(person) AS person_count,
       count(time) AS time_count,
       (sum(count(*)) OVER (PARTITION BY payload_keys))::BIGINT AS keys_total
FROM keyed_events
WHERE payload_keys IS NOT NULL
GROUP BY event, payload_keys
QUALIFY event IS NOT NULL
