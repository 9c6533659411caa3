SELECT person, offer_id, count(*) AS responses FROM label_receipts WHERE responded = 1 GROUP BY ALL
