SELECT responded, count(*) AS receipts, count(*) / sum(count(*)) OVER () AS share
FROM label_receipts
GROUP BY responded
