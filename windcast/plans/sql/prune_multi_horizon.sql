-- Delete when hour part <> 1 and (hour part <> 13 or day part > 1); rows where the rule is null stay.
WITH f AS (
  SELECT *, CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS BIGINT) AS h
  FROM forecast_values
)
SELECT * EXCLUDE (h) FROM f
WHERE NOT coalesce((h - 24 * trunc(h / 24)) <> 1 AND ((h - 24 * trunc(h / 24)) <> 13 OR trunc(h / 24) > 1), false)
