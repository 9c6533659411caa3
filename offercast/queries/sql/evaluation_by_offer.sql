SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       (tp + fn) / (tp + fp + fn + tn) AS base_rate, tp / nullif(tp + fp, 0) AS targeted_rate,
       targeted_rate / nullif(base_rate, 0) AS lift
FROM (
    SELECT coalesce(o.id, 'unknown') AS offer,
           CASE WHEN c.id IS NULL THEN 'unknown' WHEN age = 118 THEN 'no_demographics'
                ELSE 'demographics' END AS cohort,
           count(*) FILTER (predicted = 1 AND actual = 1) AS tp,
           count(*) FILTER (predicted = 1 AND actual = 0) AS fp,
           count(*) FILTER (predicted = 0 AND actual = 1) AS fn,
           count(*) FILTER (predicted = 0 AND actual = 0) AS tn
    FROM valid_matches
    LEFT JOIN portfolio o ON o.id = offer_id
    LEFT JOIN member_profiles c ON c.id = person
    GROUP BY ALL
)
