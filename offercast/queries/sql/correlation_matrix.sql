WITH wanted AS (
    SELECT 'all' AS dataset,
           unnest(['responded', 'trans_cnt', 'avg_spent', 'prev_resp', 'reward', 'difficulty',
                   'duration', 'social', 'mobile', 'bogo', 'days_registered']) AS name
    UNION ALL
    SELECT 'demographics',
           unnest(['responded', 'trans_cnt', 'avg_spent', 'prev_resp', 'reward', 'social', 'mobile',
                   'days_registered', 'age', 'income', 'gender_m', 'gender_o'])
), numbers AS (
    UNPIVOT (SELECT seq, is_sentinel,
                    COLUMNS(* EXCLUDE (seq, is_sentinel, person, offer_id, gender))::DOUBLE
             FROM listed_receipts WHERE time < 576)
    ON COLUMNS(* EXCLUDE (seq, is_sentinel)) INTO NAME name VALUE x
), cells AS (
    SELECT dataset, name, seq, x / greatest(max(abs(x)) OVER (PARTITION BY name) / 1e140, 1) AS x
    FROM wanted JOIN numbers USING (name)
    WHERE dataset = 'all' OR NOT is_sentinel
), measured AS (
    SELECT dataset, a.name AS column_a, b.name AS column_b, count(*) AS n,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS r
    FROM cells a JOIN cells b USING (dataset, seq)
    GROUP BY ALL
)
SELECT dataset, column_a, column_b, coalesce(n, 0) AS pair_count, r, round_even(r, 2) AS r_rounded
FROM (SELECT dataset, a.name AS column_a, b.name AS column_b
      FROM wanted a JOIN wanted b USING (dataset))
LEFT JOIN measured USING (dataset, column_a, column_b)
