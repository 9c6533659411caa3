WITH numbers AS (
    UNPIVOT (
        SELECT true AS train, COLUMNS(* EXCLUDE (person, offer_id))::DOUBLE
        FROM complete_training_rows
        UNION ALL BY NAME
        SELECT false AS train, COLUMNS(* EXCLUDE (person, offer_id, route))::DOUBLE
        FROM scoring_features WHERE route = 'model'
    ) ON COLUMNS(* EXCLUDE (train)) INTO NAME feature VALUE x
)
SELECT feature,
       avg(x) FILTER (train) AS train_mean, stddev_pop(x) FILTER (train) AS train_std,
       avg(x) FILTER (NOT train) AS request_mean, stddev_pop(x) FILTER (NOT train) AS request_std,
       (request_mean - train_mean) / nullif(train_std, 0) AS shift
FROM unnest(['trans_cnt', 'avg_spent', 'prev_resp', 'reward', 'social', 'mobile', 'age', 'income',
             'days_registered', 'gender_m']) AS compared(feature)
LEFT JOIN numbers USING (feature)
GROUP BY feature
