WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY person, event, time, offer_id, amount ORDER BY seq)
                  AS nth,
           person NOT IN (SELECT id FROM member_profiles) AS stranger,
           offer_id NOT IN (SELECT id FROM portfolio) AS unlisted
    FROM decoded_events
)
SELECT unnest(map_keys(broken)) AS rule, table_name, checked,
       unnest(map_values(broken)) AS violations
FROM (
    SELECT 'portfolio' AS table_name, count(*) AS checked,
           MAP {'incomplete_offer': count(*) FILTER (reward IS NULL OR channels IS NULL)} AS broken
    FROM portfolio
    UNION ALL
    SELECT 'member_profiles', count(*), MAP {
        'bad_member_date': count(*) FILTER (days_registered IS NULL),
        'missing_demographics':
            count(*) FILTER (age IS DISTINCT FROM 118 AND (age IS NULL OR income IS NULL))}
    FROM prepare_customers
    UNION ALL
    SELECT 'transcript', count(*), MAP {
        'null_field': count(*) FILTER (person IS NULL OR event IS NULL OR time IS NULL),
        'unknown_event': count(*) FILTER (
            event NOT IN ('transaction', 'offer received', 'offer viewed', 'offer completed')),
        'no_offer_id': count(*) FILTER (event IS DISTINCT FROM 'transaction' AND offer_id IS NULL),
        'no_amount': count(*) FILTER (event = 'transaction' AND amount IS NULL),
        'unknown_person': count(person) FILTER (stranger),
        'unknown_offer': count(offer_id) FILTER (unlisted),
        'repeated_event': count(*) FILTER (nth > 1)}
    FROM numbered
)
