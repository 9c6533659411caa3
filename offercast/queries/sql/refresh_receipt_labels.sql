WITH merged AS (
    SELECT seq, person, offer_id, time,
           if(lead(event, 1) OVER pair = 'offer viewed'
              AND lead(event, 2) OVER pair = 'offer completed', 1, 0) AS responded
    FROM merge_transcript_delivery
    WHERE event IS DISTINCT FROM 'transaction'
      AND person IS NOT NULL AND time IS NOT NULL AND offer_id IS NOT NULL
    WINDOW pair AS (PARTITION BY person, offer_id ORDER BY time, seq)
    QUALIFY event = 'offer received'
)
SELECT merged.*,
       CASE WHEN earlier.seq IS NULL THEN 'inserted'
            WHEN earlier.responded <> merged.responded THEN 'updated'
            ELSE 'unchanged' END AS action
FROM merged LEFT JOIN label_receipts earlier ON earlier.seq = merged.seq
