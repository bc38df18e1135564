WITH zones AS (
  SELECT s.site_id, s.county_id, s.aqs_code, s.latitude, s.longitude, c.county_name, c.state_name, c.tz
  FROM monitor_sites s JOIN counties c ON s.county_id = c.county_id
),
dr AS (SELECT DISTINCT reading_id, site_id, ts, pm25 FROM hourly_readings),
v AS (
  SELECT dr.reading_id, dr.site_id, dr.pm25, z.county_id, z.county_name, CAST(timezone(z.tz, dr.ts) AS DATE) AS day
  FROM dr JOIN zones z ON dr.site_id = z.site_id
  WHERE dr.pm25 IS NOT NULL AND NOT isnan(dr.pm25)
),
sd AS (
  SELECT site_id, day, count(*) AS n_readings, CAST(sum(CAST(pm25 AS DECIMAL(38,12))) AS DOUBLE) / count(*) AS mean_pm25 FROM v GROUP BY site_id, day
),
sda AS (SELECT sd.*, CASE WHEN mean_pm25 IS NULL OR isnan(mean_pm25) THEN NULL
  WHEN mean_pm25 <= 12.0e0 THEN CAST(round_even((50.0e0 / (12.0e0 - 0.0e0)) * (mean_pm25 - 0.0e0) + 0.0e0, 0) AS INTEGER)
  WHEN mean_pm25 <= 35.4e0 THEN CAST(round_even((49.0e0 / (35.4e0 - 12.1e0)) * (mean_pm25 - 12.1e0) + 51.0e0, 0) AS INTEGER)
  WHEN mean_pm25 <= 55.4e0 THEN CAST(round_even((49.0e0 / (55.4e0 - 35.5e0)) * (mean_pm25 - 35.5e0) + 101.0e0, 0) AS INTEGER)
  WHEN mean_pm25 <= 150.4e0 THEN CAST(round_even((49.0e0 / (150.4e0 - 55.5e0)) * (mean_pm25 - 55.5e0) + 151.0e0, 0) AS INTEGER)
  WHEN mean_pm25 <= 250.4e0 THEN CAST(round_even((99.0e0 / (250.4e0 - 150.5e0)) * (mean_pm25 - 150.5e0) + 201.0e0, 0) AS INTEGER)
  WHEN mean_pm25 <= 500.4e0 THEN CAST(round_even((199.0e0 / (500.4e0 - 250.5e0)) * (mean_pm25 - 250.5e0) + 301.0e0, 0) AS INTEGER)
  ELSE 501 END AS aqi FROM sd),
lagged AS (
  SELECT site_id, day, CAST(aqi AS DOUBLE) AS aqi,
    lag(aqi, 1) OVER w AS aqi_lag_1,
    lag(aqi, 2) OVER w AS aqi_lag_2,
    lag(aqi, 3) OVER w AS aqi_lag_3,
    lag(aqi, 4) OVER w AS aqi_lag_4,
    lag(aqi, 5) OVER w AS aqi_lag_5,
    lag(aqi, 6) OVER w AS aqi_lag_6,
    lag(aqi, 7) OVER w AS aqi_lag_7
  FROM sda
  WINDOW w AS (PARTITION BY site_id ORDER BY day)
),
feat AS (
  SELECT *, (aqi_lag_1 + aqi_lag_2 + aqi_lag_3 + aqi_lag_4 + aqi_lag_5 + aqi_lag_6 + aqi_lag_7) / 7.0e0 AS aqi_rolling_mean_7 FROM lagged
),
train AS (
  SELECT site_id, day, aqi, aqi_lag_1, aqi_lag_2, aqi_lag_3, aqi_lag_4, aqi_lag_5, aqi_lag_6, aqi_lag_7, aqi_rolling_mean_7,
    sqrt(((aqi_lag_1 - aqi_rolling_mean_7) * (aqi_lag_1 - aqi_rolling_mean_7) + (aqi_lag_2 - aqi_rolling_mean_7) * (aqi_lag_2 - aqi_rolling_mean_7) + (aqi_lag_3 - aqi_rolling_mean_7) * (aqi_lag_3 - aqi_rolling_mean_7) + (aqi_lag_4 - aqi_rolling_mean_7) * (aqi_lag_4 - aqi_rolling_mean_7) + (aqi_lag_5 - aqi_rolling_mean_7) * (aqi_lag_5 - aqi_rolling_mean_7) + (aqi_lag_6 - aqi_rolling_mean_7) * (aqi_lag_6 - aqi_rolling_mean_7) + (aqi_lag_7 - aqi_rolling_mean_7) * (aqi_lag_7 - aqi_rolling_mean_7)) / 6.0e0) AS aqi_rolling_std_7
  FROM feat
  WHERE aqi IS NOT NULL AND aqi_lag_1 IS NOT NULL AND aqi_lag_2 IS NOT NULL AND aqi_lag_3 IS NOT NULL AND aqi_lag_4 IS NOT NULL AND aqi_lag_5 IS NOT NULL AND aqi_lag_6 IS NOT NULL AND aqi_lag_7 IS NOT NULL
)
SELECT site_id, day, aqi, ((CASE WHEN aqi_lag_1 <= 100.5e0 THEN (CASE WHEN aqi_rolling_mean_7 <= 60.25e0 THEN 40.0e0 ELSE 85.0e0 END) ELSE (CASE WHEN aqi_lag_1 <= 140.5e0 THEN 125.0e0 ELSE 150.0e0 END) END) + (CASE WHEN aqi_rolling_mean_7 <= 120.25e0 THEN (CASE WHEN aqi_lag_2 <= 70.5e0 THEN 55.0e0 ELSE 110.0e0 END) ELSE 140.0e0 END) + (CASE WHEN aqi_rolling_std_7 <= 20.75e0 THEN (CASE WHEN aqi_lag_7 <= 130.5e0 THEN 70.0e0 ELSE 135.0e0 END) ELSE 100.0e0 END)) / 3.0e0 AS prediction FROM train
