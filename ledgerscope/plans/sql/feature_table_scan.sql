-- Every row of the stored feature table.
SELECT * FROM feature_log
