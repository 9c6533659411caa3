SELECT table_name, unnest(map_keys(filled)) AS column_name, row_count,
       cardinality(filled)::INTEGER AS column_count,
       row_count - unnest(map_values(filled)) AS null_count
FROM (
    SELECT 'portfolio' AS table_name, count(*) AS row_count,
           MAP {'id': count(id), 'offer_type': count(offer_type), 'difficulty': count(difficulty),
                'reward': count(reward), 'duration': count(*) FILTER (NOT isnan(duration)),
                'channels': count(channels)} AS filled
    FROM portfolio
    UNION ALL
    SELECT 'member_profiles', count(*),
           MAP {'id': count(id), 'age': count(age), 'became_member_on': count(became_member_on),
                'gender': count(gender), 'income': count(*) FILTER (NOT isnan(income))}
    FROM member_profiles
    UNION ALL
    SELECT 'transcript', count(*),
           MAP {'seq': count(seq), 'person': count(person), 'event': count(event),
                'time': count(time), 'value': count(value)}
    FROM transcript
)
