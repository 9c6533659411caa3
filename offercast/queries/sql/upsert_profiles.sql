WITH latest AS (
    SELECT id, age, became_member_on, gender, income
    FROM (SELECT * FROM ingest_profiles_jsonl WHERE status = 'ok'
          UNION ALL BY NAME SELECT * FROM member_profiles)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC NULLS LAST) = 1
)
SELECT n.*,
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN (n.age, n.became_member_on, n.gender, n.income)
                 IS DISTINCT FROM (o.age, o.became_member_on, o.gender, o.income) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM latest n LEFT JOIN member_profiles o ON o.id = n.id
