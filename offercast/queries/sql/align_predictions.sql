SELECT row_id, person, offer_id, p.responded AS predicted, o.responded AS actual
FROM past_predictions p JOIN past_outcomes o USING (row_id)
