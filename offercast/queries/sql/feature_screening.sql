WITH to_label AS (
    SELECT dataset, column_a AS feature, r_rounded AS r
    FROM correlation_matrix WHERE column_b = 'responded' AND column_a <> 'responded'
)
SELECT m.dataset, a.feature AS feature_a, b.feature AS feature_b, r_rounded AS r,
       if(abs(r_rounded) >= 0.5, 'high', 'moderate') AS strength,
       a.r AS label_r_a, b.r AS label_r_b,
       if(abs(coalesce(a.r, 0)) >= abs(coalesce(b.r, 0)), a.feature, b.feature) AS preferred
FROM correlation_matrix m
JOIN to_label a ON a.dataset = m.dataset AND a.feature = column_a
JOIN to_label b ON b.dataset = m.dataset AND b.feature = column_b
WHERE column_a < column_b AND abs(r_rounded) >= 0.4
