-- Intervals published more than once: rows, distinct values (null counts as one) and latest publication.
SELECT datetime, resolutioncode, areacode, mapcode, productiontype, count(*) AS n_rows,
       count(DISTINCT actualgenerationoutput) + max(CASE WHEN actualgenerationoutput IS NULL THEN 1 ELSE 0 END) AS n_values,
       max(updatetime) AS latest_update
FROM market_generation
GROUP BY datetime, resolutioncode, areacode, mapcode, productiontype
HAVING count(*) > 1
