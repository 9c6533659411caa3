WITH numbers (table_name, column_name, xs) AS (
    SELECT 'portfolio', unnest(['difficulty', 'reward', 'duration']),
           unnest([list(difficulty::DOUBLE), list(reward::DOUBLE), list(duration)])
    FROM portfolio
    UNION ALL
    SELECT 'member_profiles', unnest(['age', 'became_member_on', 'income']),
           unnest([list(age::DOUBLE), list(became_member_on::DOUBLE), list(income)])
    FROM member_profiles
    UNION ALL
    SELECT 'transcript', 'time', list(time::DOUBLE) FROM transcript
)
SELECT table_name, column_name, count(x) AS value_count, avg(x) AS mean,
       if(max(abs(x)) < 1e150, stddev_samp(x) FILTER (abs(x) < 1e150),
          stddev_samp(x / 1e200) * 1e200) AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT table_name, column_name, unnest(list_append([v FOR v IN xs IF isfinite(v)], NULL)) AS x
      FROM numbers)
GROUP BY ALL
