SELECT column_name, count(x) AS value_count, favg(x) AS mean,
       if(max(abs(x)) < 1e150, stddev_samp(x) FILTER (abs(x) < 1e150),
          stddev_samp(x / 1e200) * 1e200) AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (
    SELECT column_name, if(isfinite(number), number, NULL) AS x
    FROM (SELECT COLUMNS(* EXCLUDE (person, offer_id))::DOUBLE FROM training_features
          UNION ALL BY NAME SELECT NULL AS seq)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(*)))
)
GROUP BY column_name
