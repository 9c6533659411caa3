-- Everything but purchases, if it says who, when and which offer.
SELECT seq, person, offer_id, time, event
FROM decoded_events
WHERE event IS DISTINCT FROM 'transaction'
  AND person IS NOT NULL AND time IS NOT NULL AND offer_id IS NOT NULL
