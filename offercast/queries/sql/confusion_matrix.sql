SELECT actual, predicted, count(row_id) AS cases
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
LEFT JOIN valid_matches USING (actual, predicted)
GROUP BY ALL
