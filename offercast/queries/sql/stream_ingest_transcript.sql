SELECT seq, person, event, time, offer_id, amount FROM ingest_transcript_jsonl WHERE status = 'ok'
