-- The log with the offer and the amount taken out of the payload.
SELECT seq, person, event, time,
       if(map_contains(value, 'offer id'), value['offer id'], value['offer_id']) AS offer_id,
       CASE WHEN regexp_full_match(
                    value['amount'], '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(value['amount'] AS DOUBLE))
            THEN TRY_CAST(value['amount'] AS DOUBLE) END AS amount
FROM transcript
