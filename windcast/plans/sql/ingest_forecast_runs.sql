-- Forecast table after loading every pending archive (latest delivery) and next-hour retention, newest run exempt.
WITH latest AS (
  SELECT *, strptime(regexp_extract(file_name, '(\d{10})', 1), '%Y%m%d%H') AS run FROM landing_placemarks p
  WHERE received_at = (SELECT max(received_at) FROM landing_placemarks q WHERE q.file_name = p.file_name)
), pending AS (
  SELECT * FROM latest
  WHERE run NOT IN (SELECT DISTINCT time_of_prediction FROM forecast_values)
), vectors AS (
  SELECT file_name, run, station_name,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'pppp') > 0 THEN value_vectors[list_position(element_names, 'pppp')] END), '\s+') AS v_pppp,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'tx') > 0 THEN value_vectors[list_position(element_names, 'tx')] END), '\s+') AS v_tx,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'ttt') > 0 THEN value_vectors[list_position(element_names, 'ttt')] END), '\s+') AS v_ttt,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'td') > 0 THEN value_vectors[list_position(element_names, 'td')] END), '\s+') AS v_td,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'tn') > 0 THEN value_vectors[list_position(element_names, 'tn')] END), '\s+') AS v_tn,
    string_split_regex(trim(CASE WHEN list_position(element_names, 't5cm') > 0 THEN value_vectors[list_position(element_names, 't5cm')] END), '\s+') AS v_t5cm,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'dd') > 0 THEN value_vectors[list_position(element_names, 'dd')] END), '\s+') AS v_dd,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'ff') > 0 THEN value_vectors[list_position(element_names, 'ff')] END), '\s+') AS v_ff,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'fx1') > 0 THEN value_vectors[list_position(element_names, 'fx1')] END), '\s+') AS v_fx1,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'fx3') > 0 THEN value_vectors[list_position(element_names, 'fx3')] END), '\s+') AS v_fx3,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'fxh') > 0 THEN value_vectors[list_position(element_names, 'fxh')] END), '\s+') AS v_fxh,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'fxh25') > 0 THEN value_vectors[list_position(element_names, 'fxh25')] END), '\s+') AS v_fxh25,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'fxh40') > 0 THEN value_vectors[list_position(element_names, 'fxh40')] END), '\s+') AS v_fxh40,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'fxh55') > 0 THEN value_vectors[list_position(element_names, 'fxh55')] END), '\s+') AS v_fxh55,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'n') > 0 THEN value_vectors[list_position(element_names, 'n')] END), '\s+') AS v_n,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'neff') > 0 THEN value_vectors[list_position(element_names, 'neff')] END), '\s+') AS v_neff,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'nh') > 0 THEN value_vectors[list_position(element_names, 'nh')] END), '\s+') AS v_nh,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'nm') > 0 THEN value_vectors[list_position(element_names, 'nm')] END), '\s+') AS v_nm,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'nl') > 0 THEN value_vectors[list_position(element_names, 'nl')] END), '\s+') AS v_nl,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'n05') > 0 THEN value_vectors[list_position(element_names, 'n05')] END), '\s+') AS v_n05,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'vv') > 0 THEN value_vectors[list_position(element_names, 'vv')] END), '\s+') AS v_vv,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'wwm') > 0 THEN value_vectors[list_position(element_names, 'wwm')] END), '\s+') AS v_wwm,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'wwm6') > 0 THEN value_vectors[list_position(element_names, 'wwm6')] END), '\s+') AS v_wwm6,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'wwmh') > 0 THEN value_vectors[list_position(element_names, 'wwmh')] END), '\s+') AS v_wwmh,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'ww') > 0 THEN value_vectors[list_position(element_names, 'ww')] END), '\s+') AS v_ww,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'w1w2') > 0 THEN value_vectors[list_position(element_names, 'w1w2')] END), '\s+') AS v_w1w2,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'rr1c') > 0 THEN value_vectors[list_position(element_names, 'rr1c')] END), '\s+') AS v_rr1c,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'rrs1c') > 0 THEN value_vectors[list_position(element_names, 'rrs1c')] END), '\s+') AS v_rrs1c,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'rr3c') > 0 THEN value_vectors[list_position(element_names, 'rr3c')] END), '\s+') AS v_rr3c,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'rrs3c') > 0 THEN value_vectors[list_position(element_names, 'rrs3c')] END), '\s+') AS v_rrs3c,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'r602') > 0 THEN value_vectors[list_position(element_names, 'r602')] END), '\s+') AS v_r602,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'r650') > 0 THEN value_vectors[list_position(element_names, 'r650')] END), '\s+') AS v_r650,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'rh00') > 0 THEN value_vectors[list_position(element_names, 'rh00')] END), '\s+') AS v_rh00,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'rh02') > 0 THEN value_vectors[list_position(element_names, 'rh02')] END), '\s+') AS v_rh02,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'rh10') > 0 THEN value_vectors[list_position(element_names, 'rh10')] END), '\s+') AS v_rh10,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'rh50') > 0 THEN value_vectors[list_position(element_names, 'rh50')] END), '\s+') AS v_rh50,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'rd02') > 0 THEN value_vectors[list_position(element_names, 'rd02')] END), '\s+') AS v_rd02,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'rd50') > 0 THEN value_vectors[list_position(element_names, 'rd50')] END), '\s+') AS v_rd50,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'rad1h') > 0 THEN value_vectors[list_position(element_names, 'rad1h')] END), '\s+') AS v_rad1h,
    string_split_regex(trim(CASE WHEN list_position(element_names, 'sund1') > 0 THEN value_vectors[list_position(element_names, 'sund1')] END), '\s+') AS v_sund1
  FROM pending
), steps AS (
  SELECT DISTINCT file_name, step_no, CAST(regexp_replace(time_step, 'Z$', '') AS TIMESTAMP) AS ts FROM landing_steps
), loaded AS (
  SELECT s.ts AS forecast_timestamp, v.run AS time_of_prediction, v.station_name AS stationid,
    TRY_CAST(nullif(v_pppp[s.step_no], '-') AS DOUBLE) AS pppp,
    TRY_CAST(nullif(v_tx[s.step_no], '-') AS DOUBLE) AS tx,
    TRY_CAST(nullif(v_ttt[s.step_no], '-') AS DOUBLE) AS ttt,
    TRY_CAST(nullif(v_td[s.step_no], '-') AS DOUBLE) AS td,
    TRY_CAST(nullif(v_tn[s.step_no], '-') AS DOUBLE) AS tn,
    TRY_CAST(nullif(v_t5cm[s.step_no], '-') AS DOUBLE) AS t5cm,
    TRY_CAST(nullif(v_dd[s.step_no], '-') AS DOUBLE) AS dd,
    TRY_CAST(nullif(v_ff[s.step_no], '-') AS DOUBLE) AS ff,
    TRY_CAST(nullif(v_fx1[s.step_no], '-') AS DOUBLE) AS fx1,
    TRY_CAST(nullif(v_fx3[s.step_no], '-') AS DOUBLE) AS fx3,
    TRY_CAST(nullif(v_fxh[s.step_no], '-') AS DOUBLE) AS fxh,
    TRY_CAST(nullif(v_fxh25[s.step_no], '-') AS DOUBLE) AS fxh25,
    TRY_CAST(nullif(v_fxh40[s.step_no], '-') AS DOUBLE) AS fxh40,
    TRY_CAST(nullif(v_fxh55[s.step_no], '-') AS DOUBLE) AS fxh55,
    TRY_CAST(nullif(v_n[s.step_no], '-') AS DOUBLE) AS n,
    TRY_CAST(nullif(v_neff[s.step_no], '-') AS DOUBLE) AS neff,
    TRY_CAST(nullif(v_nh[s.step_no], '-') AS DOUBLE) AS nh,
    TRY_CAST(nullif(v_nm[s.step_no], '-') AS DOUBLE) AS nm,
    TRY_CAST(nullif(v_nl[s.step_no], '-') AS DOUBLE) AS nl,
    TRY_CAST(nullif(v_n05[s.step_no], '-') AS DOUBLE) AS n05,
    TRY_CAST(nullif(v_vv[s.step_no], '-') AS DOUBLE) AS vv,
    TRY_CAST(nullif(v_wwm[s.step_no], '-') AS DOUBLE) AS wwm,
    TRY_CAST(nullif(v_wwm6[s.step_no], '-') AS DOUBLE) AS wwm6,
    TRY_CAST(nullif(v_wwmh[s.step_no], '-') AS DOUBLE) AS wwmh,
    TRY_CAST(nullif(v_ww[s.step_no], '-') AS DOUBLE) AS ww,
    TRY_CAST(nullif(v_w1w2[s.step_no], '-') AS DOUBLE) AS w1w2,
    TRY_CAST(nullif(v_rr1c[s.step_no], '-') AS DOUBLE) AS rr1c,
    TRY_CAST(nullif(v_rrs1c[s.step_no], '-') AS DOUBLE) AS rrs1c,
    TRY_CAST(nullif(v_rr3c[s.step_no], '-') AS DOUBLE) AS rr3c,
    TRY_CAST(nullif(v_rrs3c[s.step_no], '-') AS DOUBLE) AS rrs3c,
    TRY_CAST(nullif(v_r602[s.step_no], '-') AS DOUBLE) AS r602,
    TRY_CAST(nullif(v_r650[s.step_no], '-') AS DOUBLE) AS r650,
    TRY_CAST(nullif(v_rh00[s.step_no], '-') AS DOUBLE) AS rh00,
    TRY_CAST(nullif(v_rh02[s.step_no], '-') AS DOUBLE) AS rh02,
    TRY_CAST(nullif(v_rh10[s.step_no], '-') AS DOUBLE) AS rh10,
    TRY_CAST(nullif(v_rh50[s.step_no], '-') AS DOUBLE) AS rh50,
    TRY_CAST(nullif(v_rd02[s.step_no], '-') AS DOUBLE) AS rd02,
    TRY_CAST(nullif(v_rd50[s.step_no], '-') AS DOUBLE) AS rd50,
    TRY_CAST(nullif(v_rad1h[s.step_no], '-') AS DOUBLE) AS rad1h,
    TRY_CAST(nullif(v_sund1[s.step_no], '-') AS DOUBLE) AS sund1
  FROM vectors v JOIN steps s ON s.file_name = v.file_name
), table_after AS (
  SELECT * FROM forecast_values UNION ALL BY NAME SELECT * FROM loaded
), f AS (
  SELECT *, CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS BIGINT) AS h
  FROM table_after
)
SELECT * EXCLUDE (h) FROM f
WHERE time_of_prediction = (SELECT max(time_of_prediction) FROM table_after)
   OR NOT coalesce((h - 24 * trunc(h / 24)) <> 1 OR trunc(h / 24) > 0, false)
