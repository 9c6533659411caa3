SELECT seq, person, offer_id, time, responded, time = 576 AS held_out
FROM listed_receipts
WHERE time <= 576
