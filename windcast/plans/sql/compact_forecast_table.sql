-- One copy of each distinct row.
SELECT DISTINCT * FROM forecast_values
