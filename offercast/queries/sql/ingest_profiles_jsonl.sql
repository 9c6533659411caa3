WITH checked AS (
    SELECT line_id, doc,
           json_type(doc) = 'OBJECT'
               AND coalesce(json_type(doc, '$.id'), 'NULL') IN ('NULL', 'VARCHAR')
               AND coalesce(json_type(doc, '$.gender'), 'NULL') IN ('NULL', 'VARCHAR')
               AND coalesce(json_type(doc, '$.age'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
               AND ((doc ->> 'age') IS NULL)
                   = (TRY_CAST(doc ->> 'age' AS BIGINT) IS NULL)
               AND coalesce(json_type(doc, '$.became_member_on'), 'NULL')
                   IN ('NULL', 'BIGINT', 'UBIGINT')
               AND ((doc ->> 'became_member_on') IS NULL)
                   = (TRY_CAST(doc ->> 'became_member_on' AS BIGINT) IS NULL)
               AND coalesce(json_type(doc, '$.income'), 'NULL')
                   IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS typed
    FROM (SELECT line_id, TRY_CAST(line AS JSON) AS doc
          FROM profile_lines WHERE trim(line, ' ') <> '')
)
SELECT line_id, status, ok ->> 'id' AS id, (ok ->> 'age')::BIGINT AS age,
       (ok ->> 'became_member_on')::BIGINT AS became_member_on, ok ->> 'gender' AS gender,
       (ok ->> 'income')::DOUBLE AS income
FROM (SELECT line_id, if(typed, if((doc ->> 'id') IS NULL, 'no_id', 'ok'), 'malformed') AS status,
             if(status = 'ok', doc, NULL) AS ok
      FROM checked)
