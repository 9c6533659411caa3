WITH checked AS (
    SELECT seq,
           if(json_type(doc) = 'OBJECT'
               AND coalesce(json_type(doc, '$.person'), 'NULL') IN ('NULL', 'VARCHAR')
               AND coalesce(json_type(doc, '$.event'), 'NULL') IN ('NULL', 'VARCHAR')
               AND coalesce(json_type(doc, '$.time'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
               AND ((doc ->> 'time') IS NULL)
                   = (TRY_CAST(doc ->> 'time' AS BIGINT) IS NULL)
               AND coalesce(json_type(doc, '$.value'), 'NULL') IN ('NULL', 'OBJECT'),
              doc, NULL) AS ok
    FROM (SELECT DISTINCT seq, TRY_CAST(line AS JSON) AS doc
          FROM transcript_lines WHERE trim(line, ' ') <> '')
)
SELECT seq, if(ok IS NULL, 'malformed', 'ok') AS status, ok ->> 'person' AS person,
       ok ->> 'event' AS event, (ok ->> 'time')::BIGINT AS time,
       CASE WHEN json_type(payload) = 'OBJECT'
            THEN coalesce(array_to_string(json_keys(payload), ', '), '') END AS payload_keys,
       if(list_contains(json_keys(payload), 'offer id'),
          payload ->> 'offer id', payload ->> 'offer_id') AS offer_id,
       CASE WHEN regexp_full_match(written, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(written AS DOUBLE))
            THEN TRY_CAST(written AS DOUBLE) END AS amount
FROM (SELECT *, ok -> 'value' AS payload, ok ->> '$.value.amount' AS written FROM checked)
