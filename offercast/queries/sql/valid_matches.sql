-- Predictions with their outcome, where both are 0 or 1.
SELECT * FROM align_predictions WHERE predicted IN (0, 1) AND actual IN (0, 1)
