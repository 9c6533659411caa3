SELECT r.*, time + 24 * duration AS expires, completion_time,
       if(responded = 1 AND (expires IS NULL OR completion_time <= expires), 1, 0)
           AS responded_in_time
FROM label_receipts r JOIN prepare_offers USING (offer_id) LEFT JOIN response_times USING (seq)
