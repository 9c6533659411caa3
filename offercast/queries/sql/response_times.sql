-- Each response with the hours of its view and its completion.
SELECT * FROM (
    SELECT seq, lead(time, 1) OVER pair AS view_time, lead(time, 2) OVER pair AS completion_time
    FROM offer_events
    WINDOW pair AS (PARTITION BY person, offer_id ORDER BY time, seq)
)
WHERE seq IN (SELECT seq FROM label_receipts WHERE responded = 1)
