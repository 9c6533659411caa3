SELECT offer_id, stage, count(*) AS responses, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours,
       max(hours) AS max_hours
FROM (SELECT offer_id, unnest(['view', 'completion']) AS stage,
             unnest([view_time, completion_time]) - time AS hours
      FROM actionable_receipts JOIN response_times USING (seq))
GROUP BY ALL
