SELECT person, count(*) AS trans_cnt, count(amount) AS amount_cnt, avg(amount) AS avg_spent
FROM purchases
WHERE person IS NOT NULL
GROUP BY person
