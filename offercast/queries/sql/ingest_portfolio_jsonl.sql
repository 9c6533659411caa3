WITH checked AS (
    SELECT line_id, doc,
           json_type(doc) = 'OBJECT'
               AND coalesce(json_type(doc, '$.id'), 'NULL') IN ('NULL', 'VARCHAR')
               AND coalesce(json_type(doc, '$.offer_type'), 'NULL') IN ('NULL', 'VARCHAR')
               AND coalesce(json_type(doc, '$.difficulty'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
               AND ((doc ->> 'difficulty') IS NULL)
                   = (TRY_CAST(doc ->> 'difficulty' AS BIGINT) IS NULL)
               AND coalesce(json_type(doc, '$.reward'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
               AND ((doc ->> 'reward') IS NULL)
                   = (TRY_CAST(doc ->> 'reward' AS BIGINT) IS NULL)
               AND coalesce(json_type(doc, '$.duration'), 'NULL')
                   IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               AND coalesce(json_type(doc, '$.channels'), 'NULL') IN ('NULL', 'ARRAY')
               AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, '$.channels[*]')) AS typed
    FROM (SELECT line_id, TRY_CAST(line AS JSON) AS doc
          FROM portfolio_lines WHERE trim(line, ' ') <> '')
)
SELECT line_id, status, ok ->> 'id' AS id, ok ->> 'offer_type' AS offer_type,
       (ok ->> 'difficulty')::BIGINT AS difficulty, (ok ->> 'reward')::BIGINT AS reward,
       (ok ->> 'duration')::DOUBLE AS duration,
       CASE WHEN json_type(ok, '$.channels') = 'ARRAY'
            THEN coalesce(array_to_string(ok ->> '$.channels[*]', ','), '') END AS channels
FROM (SELECT line_id, if(typed, if((doc ->> 'id') IS NULL, 'no_id', 'ok'), 'malformed') AS status,
             if(status = 'ok', doc, NULL) AS ok
      FROM checked)
