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
cd AS (
  SELECT county, date, CAST(sum(CAST(daily_aqi AS DECIMAL(38,12))) AS DOUBLE) / count(daily_aqi) AS aqi, count(*) AS n_rows
  FROM typed GROUP BY county, date
),
unhealthy AS (SELECT county, date, aqi FROM cd WHERE NOT isnan(aqi) AND trunc(aqi) > 100),
starts AS (
  SELECT u.*, NOT EXISTS (FROM unhealthy b WHERE b.county = u.county AND b.date = u.date - 1) AS is_start FROM unhealthy u
),
runs AS (SELECT *, max(date) FILTER (WHERE is_start) OVER (PARTITION BY county ORDER BY date) AS start_date FROM starts)
SELECT county, start_date, max(date) AS end_date, count(*) AS n_days, avg(aqi) AS mean_aqi, max(aqi) AS peak_aqi,
  arg_min(date, struct_pack(v := -aqi, d := date)) AS peak_date
FROM runs GROUP BY county, start_date
