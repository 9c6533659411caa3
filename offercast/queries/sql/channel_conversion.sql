SELECT channel, count(DISTINCT r.offer_id) AS offers, count(*) AS receipts,
       count(*) FILTER (next_event = 'offer viewed') AS viewed,
       sum(responded)::BIGINT AS responses,
       viewed / receipts AS view_rate, responses / receipts AS conversion_rate
FROM actionable_receipts r
JOIN offer_event_sequences USING (seq)
JOIN (SELECT DISTINCT id, unnest(channels) AS channel FROM portfolio) ON id = r.offer_id
WHERE channel IS NOT NULL
GROUP BY channel
