SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS row_id, person, offer_id, responded
FROM listed_receipts
WHERE time = 576
