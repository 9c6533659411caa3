SELECT offer_id, count(*) AS receipts, sum(responded)::BIGINT AS responses,
       avg(responded) AS conversion_rate
FROM actionable_receipts
GROUP BY offer_id
