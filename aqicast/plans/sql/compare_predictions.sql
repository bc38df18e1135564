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
  ELSE 501 END AS aqi FROM sd)
SELECT l.log_seq, l.site_id, l.target_date AS date, CAST(sda.aqi AS DOUBLE) AS actual_aqi, l.predicted_aqi, l.model_variant
FROM prediction_log l JOIN sda ON sda.site_id = l.site_id AND sda.day = l.target_date
