SELECT person, count(*) AS trans_cnt, count(amount) AS amount_cnt, avg(amount) AS avg_spent,
       count(*) FILTER (origin = 'delivered') AS new_transactions
FROM merge_transcript_delivery
WHERE event = 'transaction' AND person IS NOT NULL
GROUP BY person
