SELECT seq, person, offer_id, time, if(is_sentinel, 'no_demographics', 'demographics') AS cohort,
       responded, trans_cnt, avg_spent, prev_resp, reward, social, mobile,
       if(is_sentinel, NULL, age) AS age, if(is_sentinel, NULL, income) AS income,
       days_registered, if(is_sentinel, NULL, gender_m) AS gender_m
FROM listed_receipts
WHERE time < 576
