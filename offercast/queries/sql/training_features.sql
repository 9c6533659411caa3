SELECT seq, person, offer_id, time, responded, trans_cnt, avg_spent, prev_resp,
       reward, social, mobile, age, income, days_registered, gender_m
FROM listed_receipts
WHERE NOT is_sentinel
