SELECT is_sentinel, count(id) AS customers,
       count(id) / (SELECT nullif(count(*), 0) FROM member_profiles) AS share,
       count(id) - count(age) AS null_age, count(id) - count(gender) AS null_gender,
       count(id) FILTER (income IS NULL OR isnan(income)) AS null_income,
       count(id) - count(became_member_on) AS null_member_date,
       count(id) FILTER (gender IS NULL AND (income IS NULL OR isnan(income))) AS null_both
FROM unnest([true, false]) AS sides(is_sentinel)
LEFT JOIN member_profiles ON is_sentinel = (age IS NOT DISTINCT FROM 118)
GROUP BY is_sentinel
