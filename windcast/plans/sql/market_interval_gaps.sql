-- Stretches of missing intervals per series: every expected interval, less those present, joined where they touch.
WITH series AS (
  SELECT DISTINCT resolutioncode, areacode, mapcode, productiontype, CAST(regexp_extract(resolutioncode, '^PT(\d+)M$', 1) AS INT) AS minutes
  FROM market_generation
), span AS (
  SELECT min(datetime) AS lo, max(datetime) AS hi FROM market_generation
), expected AS (
  SELECT s.*, unnest(generate_series(date_trunc('day', lo), hi, to_minutes(minutes))) AS datetime FROM series s, span
), missing AS (
  SELECT e.* FROM expected e, span
  WHERE e.datetime >= lo AND NOT EXISTS (
    SELECT 1 FROM market_generation g
    WHERE g.datetime = e.datetime AND g.resolutioncode = e.resolutioncode AND g.areacode = e.areacode AND g.mapcode = e.mapcode AND g.productiontype = e.productiontype)
), numbered AS (
  SELECT *, datetime - to_minutes(CAST(minutes * row_number() OVER (PARTITION BY resolutioncode, areacode, mapcode, productiontype ORDER BY datetime) AS INT)) AS stretch
  FROM missing
)
SELECT resolutioncode, areacode, mapcode, productiontype, min(datetime) AS gap_start, max(datetime) AS gap_end, count(*) AS n_missing
FROM numbered
GROUP BY resolutioncode, areacode, mapcode, productiontype, stretch
