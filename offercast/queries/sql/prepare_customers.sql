SELECT id AS person, gender, age, if(isfinite(income), income, NULL) AS income,
       CASE WHEN became_member_on BETWEEN 10000000 AND 99999999
            THEN DATE '2024-02-01' - try_strptime(became_member_on::VARCHAR, '%Y%m%d')::DATE
       END::INTEGER AS days_registered
FROM member_profiles
