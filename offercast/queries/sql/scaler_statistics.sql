WITH numbers AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (person, offer_id))::DOUBLE FROM complete_training_rows)
    ON COLUMNS(*) INTO NAME feature VALUE x
)
SELECT feature, count(x) AS row_count, avg(x) AS mean,
       if(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM unnest(['reward', 'age', 'income', 'days_registered', 'trans_cnt', 'avg_spent'])
     AS scaled(feature)
LEFT JOIN numbers USING (feature)
GROUP BY feature
