-- The log with the keys of each payload as one text.
SELECT seq, person, event, time,
       if(cardinality(value) = 0, '', array_to_string(map_keys(value), ', ')) AS payload_keys
FROM transcript
