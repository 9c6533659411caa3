SELECT r.seq, r.person, r.offer_id, r.time, count(p.seq) AS window_transactions,
       coalesce(fsum(amount), 0) AS window_spend
FROM label_receipts r
JOIN portfolio ON id = r.offer_id AND isfinite(duration)
LEFT JOIN purchases p
       ON p.person = r.person AND duration >= 0 AND p.time BETWEEN r.time AND r.time + 24 * duration
GROUP BY ALL
