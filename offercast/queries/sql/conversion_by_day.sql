SELECT *, responses / receipts AS conversion_rate,
       sum(responses) OVER so_far / sum(receipts) OVER so_far AS running_rate
FROM (SELECT offer_id, floor(time / 24)::BIGINT AS day, count(*) AS receipts,
             sum(responded)::BIGINT AS responses
      FROM actionable_receipts GROUP BY ALL)
WINDOW so_far AS (PARTITION BY offer_id ORDER BY day)
