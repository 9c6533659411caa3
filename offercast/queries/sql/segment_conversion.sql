WITH banded AS (
    SELECT person, responded, if(gender IN ('F', 'M', 'O'), gender, 'unknown') AS g,
           if(age <> 118, (floor(age / 10) * 10)::BIGINT::VARCHAR, 'unknown') AS a,
           CASE WHEN income IS NULL THEN 'unknown' WHEN income < 50000 THEN 'low'
                WHEN income < 80000 THEN 'middle' ELSE 'high' END AS i
    FROM listed_receipts
)
SELECT coalesce(g, 'all') AS gender, coalesce(a, 'all') AS age_band,
       coalesce(i, 'all') AS income_band, count(*) AS receipts,
       count(DISTINCT person) AS customers, sum(responded)::BIGINT AS responses,
       avg(responded) AS conversion_rate
FROM banded
GROUP BY CUBE (g, a, i)
HAVING count(*) > 0
