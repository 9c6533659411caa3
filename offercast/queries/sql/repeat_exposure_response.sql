SELECT least(nth, 5)::INTEGER AS exposure, prev_resp_strict AS responded_before,
       count(*) AS receipts, count(DISTINCT person) AS customers,
       sum(responded)::BIGINT AS responses, avg(responded) AS conversion_rate
FROM (SELECT *, row_number() OVER (PARTITION BY person, offer_id ORDER BY time, seq) AS nth
      FROM receipt_history SEMI JOIN prepare_offers USING (offer_id))
GROUP BY ALL
