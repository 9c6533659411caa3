-- Receipts with their actionable offer and their known customer.
SELECT *, if(gender = 'M', 1, 0) AS gender_m, if(gender = 'O', 1, 0) AS gender_o,
       age IS NOT DISTINCT FROM 118 AS is_sentinel
FROM receipt_history JOIN prepare_offers USING (offer_id) JOIN prepare_customers USING (person)
