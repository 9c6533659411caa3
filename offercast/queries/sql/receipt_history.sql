SELECT r.*, coalesce(trans_cnt, 0) AS trans_cnt, coalesce(avg_spent, 0) AS avg_spent,
       (sum(responded) OVER pair)::BIGINT AS responses_so_far,
       if(sum(responded) OVER pair > 1, 1, 0) AS prev_resp,
       coalesce(max(responded) OVER (pair ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS prev_resp_strict
FROM label_receipts r LEFT JOIN customer_spend USING (person)
WINDOW pair AS (PARTITION BY person, offer_id ORDER BY time, seq)
