-- One row with the means (m) and scales (s) by feature.
SELECT map(list(feature), list(mean)) AS m, map(list(feature), list(scale)) AS s
FROM scaler_statistics
