SELECT count(*) FILTER (p.responded IN (0, 1) AND o.responded IN (0, 1)) AS evaluated,
       count(*) FILTER (p.row_id = o.row_id) - evaluated AS invalid,
       count(*) FILTER (o.row_id IS NULL) AS no_outcome,
       count(*) FILTER (p.row_id IS NULL) AS no_prediction,
       count(*) FILTER (p.responded = 1 AND o.responded = 1) AS tp,
       count(*) FILTER (p.responded = 1 AND o.responded = 0) AS fp,
       count(*) FILTER (p.responded = 0 AND o.responded = 1) AS fn,
       count(*) FILTER (p.responded = 0 AND o.responded = 0) AS tn,
       (tp + tn) / nullif(evaluated, 0) AS accuracy,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM past_predictions p FULL JOIN past_outcomes o ON p.row_id = o.row_id
