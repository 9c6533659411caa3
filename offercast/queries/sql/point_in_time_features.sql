SELECT r.seq, r.person, r.offer_id, r.time, r.responded, count(p.seq) AS trans_cnt,
       coalesce(avg(p.amount), 0) AS avg_spent, r.prev_resp_strict AS prev_resp
FROM receipt_history r LEFT JOIN purchases p ON p.person = r.person AND p.time < r.time
GROUP BY ALL
