WITH masked AS (
    SELECT seq, if(lead(event, 1) OVER pair = 'offer viewed'
                   AND lead(event, 2) OVER pair = 'offer completed', 1, 0) AS responded_masked
    FROM offer_events
    WHERE event IS DISTINCT FROM 'offer received' OR time <> 576
    WINDOW pair AS (PARTITION BY person, offer_id ORDER BY time, seq)
)
SELECT r.*, responded_masked
FROM label_receipts r JOIN masked USING (seq)
SEMI JOIN (SELECT * FROM label_receipts WHERE time = 576) USING (person, offer_id)
