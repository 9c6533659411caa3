SELECT *, row_number() OVER pair AS step,
       lead(event, 1) OVER pair AS next_event, lead(event, 2) OVER pair AS second_event
FROM offer_events
WINDOW pair AS (PARTITION BY person, offer_id ORDER BY time, seq)
