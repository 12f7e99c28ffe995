-- Keys stored more than once and whether all copies agree in the 40 elements (null = null, NaN = NaN).
SELECT time_of_prediction, stationid, forecast_timestamp, count(*) AS n_rows,
  count(DISTINCT (pppp, tx, ttt, td, tn, t5cm, dd, ff, fx1, fx3, fxh, fxh25, fxh40, fxh55, n, neff, nh, nm, nl, n05,
                  vv, wwm, wwm6, wwmh, ww, w1w2, rr1c, rrs1c, rr3c, rrs3c, r602, r650, rh00, rh02, rh10, rh50, rd02,
                  rd50, rad1h, sund1)) = 1 AS identical
FROM forecast_values
GROUP BY time_of_prediction, stationid, forecast_timestamp
HAVING count(*) > 1
