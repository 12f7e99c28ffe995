-- Placemarks of the newest archive (latest delivery), coordinates split on commas.
WITH d AS (
  SELECT *, strptime(regexp_extract(file_name, '(\d{10})', 1), '%Y%m%d%H') AS run FROM landing_placemarks
), latest AS (
  SELECT * FROM d WHERE received_at = (SELECT max(received_at) FROM d d2 WHERE d2.file_name = d.file_name)
)
SELECT station_name AS stationid,
  TRY_CAST(nullif(trim(split_part(coordinates, ',', 1)), '') AS DOUBLE) AS lat,
  TRY_CAST(nullif(trim(split_part(coordinates, ',', 2)), '') AS DOUBLE) AS long,
  TRY_CAST(nullif(trim(split_part(coordinates, ',', 3)), '') AS DOUBLE) AS height
FROM latest WHERE run = (SELECT max(run) FROM latest)
