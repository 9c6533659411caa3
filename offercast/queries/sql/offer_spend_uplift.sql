WITH members AS (
    SELECT id AS person, if(age = 118, 'no_demographics', 'demographics') AS cohort
    FROM member_profiles
), sent AS (
    SELECT person, time, count(DISTINCT offer_id) AS offers, min(offer_id) AS offer_id
    FROM offer_events JOIN members USING (person)
    WHERE event = 'offer received'
    GROUP BY person, time
), waves AS (
    SELECT time AS wave, lead(time) OVER (ORDER BY time) AS next_wave
    FROM sent
    GROUP BY time
    HAVING 10 * count(*) >= (SELECT count(*) FROM members)
), spent AS (
    SELECT m.person, cohort, wave, coalesce(sum(amount), 0) AS spend
    FROM members m CROSS JOIN waves
    LEFT JOIN purchases p
        ON p.person = m.person AND p.time >= wave AND (next_wave IS NULL OR p.time < next_wave)
    GROUP BY m.person, cohort, wave
), arms AS (
    SELECT wave, cohort, offer_id, count(*) AS n, avg(spend) AS mean, var_samp(spend) AS var
    FROM spent LEFT JOIN sent ON sent.person = spent.person AND sent.time = wave
    WHERE coalesce(offers, 0) <= 1
    GROUP BY wave, cohort, offer_id
)
SELECT r.wave, r.cohort, r.offer_id, r.n AS recipients, coalesce(c.n, 0) AS controls,
       r.mean AS recipient_spend, c.mean AS control_spend, r.mean - c.mean AS uplift,
       sqrt(r.var / r.n + c.var / c.n) AS std_error
FROM arms r
JOIN portfolio ON portfolio.id = r.offer_id
LEFT JOIN arms c ON c.wave = r.wave AND c.cohort = r.cohort AND c.offer_id IS NULL
