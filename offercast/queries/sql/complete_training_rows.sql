SELECT * FROM training_features WHERE COLUMNS(*) IS NOT NULL
