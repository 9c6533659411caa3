SELECT seq, person, offer_id, time,
       if(next_event = 'offer viewed' AND second_event = 'offer completed', 1, 0) AS responded
FROM offer_event_sequences
WHERE event = 'offer received'
