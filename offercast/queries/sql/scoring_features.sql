SELECT row_id, q.person, q.offer_id,
       CASE WHEN age = 118 THEN 'fallback'
            WHEN reward IS NULL OR age IS NULL OR income IS NULL OR days_registered IS NULL
            THEN 'unscorable'
            ELSE 'model' END AS route,
       coalesce(trans_cnt, 0) AS trans_cnt, coalesce(avg_spent, 0) AS avg_spent,
       if(responses > 0, 1, 0) AS prev_resp,
       reward, social, mobile, age, income, days_registered, if(gender = 'M', 1, 0) AS gender_m
FROM score_requests q
LEFT JOIN customer_spend s ON s.person = q.person
LEFT JOIN distinct_responders r ON r.person = q.person AND r.offer_id = q.offer_id
LEFT JOIN prepare_offers o ON o.offer_id = q.offer_id
LEFT JOIN prepare_customers c ON c.person = q.person
