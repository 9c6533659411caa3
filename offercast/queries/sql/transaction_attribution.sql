SELECT p.*, v.seq AS view_seq, v.offer_id, p.time - v.time AS hours_since_view
FROM purchases p
LEFT JOIN offer_events v
       ON v.event = 'offer viewed' AND v.person = p.person AND (v.time, v.seq) < (p.time, p.seq)
WHERE p.person IS NOT NULL AND p.time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY v.time DESC, v.seq DESC) = 1
