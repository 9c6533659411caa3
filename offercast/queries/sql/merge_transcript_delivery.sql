SELECT seq, 'stored' AS origin, * EXCLUDE (seq) FROM decoded_events
UNION ALL
SELECT seq, 'delivered', * EXCLUDE (seq)
FROM stream_ingest_transcript ANTI JOIN transcript USING (seq)
