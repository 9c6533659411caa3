WITH shape AS (
    SELECT count(age) AS n, min(age) AS low, max(age) - low AS span,
           2 * (quantile_cont(age, 0.75) - quantile_cont(age, 0.25)) / cbrt(n) AS h,
           CASE WHEN span = 0 THEN 1 WHEN h = 0 THEN least(floor(sqrt(n)), 50)
                ELSE least(ceil(span / h), 50) END::INTEGER AS k
    FROM member_profiles
    HAVING count(age) > 0
), bins AS (
    SELECT *, unnest(range(k))::INTEGER AS bin, if(span = 0, 1, span / k) AS width,
           low - if(span = 0, 0.5, 0) AS origin
    FROM shape
)
SELECT bin, origin + bin * width AS lower_edge, origin + (bin + 1) * width AS upper_edge,
       count(age) AS customers, count(age) / (n * width) AS density
FROM bins LEFT JOIN member_profiles ON bin = least((age - low) * k // greatest(span, 1), k - 1)
GROUP BY bin, origin, width, n
