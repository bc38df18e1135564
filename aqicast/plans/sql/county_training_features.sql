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
lagged AS (
  SELECT county, date, CAST(aqi AS DOUBLE) AS aqi,
    lag(aqi, 1) OVER w AS aqi_lag_1,
    lag(aqi, 2) OVER w AS aqi_lag_2,
    lag(aqi, 3) OVER w AS aqi_lag_3,
    lag(aqi, 4) OVER w AS aqi_lag_4,
    lag(aqi, 5) OVER w AS aqi_lag_5,
    lag(aqi, 6) OVER w AS aqi_lag_6,
    lag(aqi, 7) OVER w AS aqi_lag_7
  FROM cd
  WINDOW w AS (PARTITION BY county ORDER BY date)
),
feat AS (
  SELECT *, (aqi_lag_1 + aqi_lag_2 + aqi_lag_3 + aqi_lag_4 + aqi_lag_5 + aqi_lag_6 + aqi_lag_7) / 7.0e0 AS aqi_rolling_mean_7 FROM lagged
),
train AS (
  SELECT county, date, aqi, aqi_lag_1, aqi_lag_2, aqi_lag_3, aqi_lag_4, aqi_lag_5, aqi_lag_6, aqi_lag_7, aqi_rolling_mean_7,
    sqrt(((aqi_lag_1 - aqi_rolling_mean_7) * (aqi_lag_1 - aqi_rolling_mean_7) + (aqi_lag_2 - aqi_rolling_mean_7) * (aqi_lag_2 - aqi_rolling_mean_7) + (aqi_lag_3 - aqi_rolling_mean_7) * (aqi_lag_3 - aqi_rolling_mean_7) + (aqi_lag_4 - aqi_rolling_mean_7) * (aqi_lag_4 - aqi_rolling_mean_7) + (aqi_lag_5 - aqi_rolling_mean_7) * (aqi_lag_5 - aqi_rolling_mean_7) + (aqi_lag_6 - aqi_rolling_mean_7) * (aqi_lag_6 - aqi_rolling_mean_7) + (aqi_lag_7 - aqi_rolling_mean_7) * (aqi_lag_7 - aqi_rolling_mean_7)) / 6.0e0) AS aqi_rolling_std_7
  FROM feat
  WHERE aqi IS NOT NULL AND aqi_lag_1 IS NOT NULL AND aqi_lag_2 IS NOT NULL AND aqi_lag_3 IS NOT NULL AND aqi_lag_4 IS NOT NULL AND aqi_lag_5 IS NOT NULL AND aqi_lag_6 IS NOT NULL AND aqi_lag_7 IS NOT NULL
)
SELECT * FROM train
