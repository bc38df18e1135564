WITH typed AS (
  SELECT d AS date, county, state, daily_aqi, site_latitude, site_longitude, source, site_code, poc, pm25, units, daily_obs_count, percent_complete, aqs_parameter_code, aqs_parameter_desc, cbsa_code, cbsa_name, state_code, county_code, site_name
  FROM (SELECT CASE
    WHEN regexp_matches(trim(obs_date, E' \t\n\r'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN CAST(try_strptime(trim(obs_date, E' \t\n\r'), '%Y-%m-%d') AS DATE)
    WHEN regexp_matches(trim(obs_date, E' \t\n\r'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
      THEN CAST(try_strptime(trim(obs_date, E' \t\n\r'), '%m/%d/%Y') AS DATE)
  END AS d, * FROM observations)
  WHERE d IS NOT NULL
),
act AS (
  SELECT s.site_id, t.date, CAST(sum(CAST(t.daily_aqi AS DECIMAL(38,12))) AS DOUBLE) / count(t.daily_aqi) AS actual_aqi
  FROM typed t JOIN monitor_sites s ON t.site_code = s.aqs_code GROUP BY s.site_id, t.date
),
pairs AS (
  SELECT l.site_id, l.target_date AS date, l.log_seq, act.actual_aqi, l.predicted_aqi,
    row_number() OVER (PARTITION BY l.site_id ORDER BY l.target_date DESC, l.log_seq DESC) AS rk
  FROM prediction_log l JOIN act ON act.site_id = l.site_id AND act.date = l.target_date
)
SELECT site_id, date, log_seq, actual_aqi, predicted_aqi FROM pairs WHERE rk <= 14
