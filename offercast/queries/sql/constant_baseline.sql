SELECT cohort, prediction, count(*) AS receipts, sum(responded)::BIGINT AS responses,
       avg((responded = prediction)::INTEGER) AS accuracy,
       prediction * 2 * responses / (receipts + responses) AS f1
FROM (SELECT cohort, responded, unnest([0, 1]) AS prediction FROM analysis_datasets)
GROUP BY cohort, prediction
