WITH shape AS (
    SELECT stddev_samp(age) * count(age) ** -0.2 AS h, min(age) - 3 * h AS low,
           max(age) + 3 * h AS high
    FROM member_profiles
    HAVING count(DISTINCT age) > 1
), grid AS (
    SELECT h, point, low + point * (high - low) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS point FROM shape)
)
SELECT point, x AS age,
       (SELECT avg(exp(-0.5 * ((x - p.age) / h) ** 2)) FROM member_profiles p)
           / (h * sqrt(2 * pi())) AS density
FROM grid
