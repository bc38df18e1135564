WITH zones AS (
  SELECT s.site_id, s.county_id, s.aqs_code, s.latitude, s.longitude, c.county_name, c.state_name, c.tz
  FROM monitor_sites s JOIN counties c ON s.county_id = c.county_id
),
ordered AS (
  SELECT r.*, max(ts) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prev_max
  FROM hourly_readings r
),
first_arrival AS (
  SELECT * FROM ordered QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at) = 1
),
j AS (
  SELECT f.*, CAST(timezone(z.tz, f.ts) AS DATE) AS day, z.tz FROM first_arrival f JOIN zones z ON f.site_id = z.site_id
),
j2 AS (SELECT j.*, timezone(tz, CAST(day + 1 AS TIMESTAMP)) AS day_end FROM j),
kept AS (
  SELECT * FROM j2
  WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND (prev_max IS NULL OR day_end > prev_max - INTERVAL 2 HOURS)
    AND day_end <= (SELECT max(ts) FROM hourly_readings) - INTERVAL 2 HOURS
),
d AS (SELECT site_id, day, count(*) AS n_readings, CAST(sum(CAST(pm25 AS DECIMAL(38,12))) AS DOUBLE) / count(*) AS mean_pm25 FROM kept GROUP BY site_id, day)
SELECT site_id, day, CAST(n_readings AS INTEGER) AS n_readings, mean_pm25, CASE WHEN mean_pm25 IS NULL OR isnan(mean_pm25) THEN NULL
  WHEN mean_pm25 <= 12.0e0 THEN CAST(round_even((50.0e0 / (12.0e0 - 0.0e0)) * (mean_pm25 - 0.0e0) + 0.0e0, 0) AS INTEGER)
  WHEN mean_pm25 <= 35.4e0 THEN CAST(round_even((49.0e0 / (35.4e0 - 12.1e0)) * (mean_pm25 - 12.1e0) + 51.0e0, 0) AS INTEGER)
  WHEN mean_pm25 <= 55.4e0 THEN CAST(round_even((49.0e0 / (55.4e0 - 35.5e0)) * (mean_pm25 - 35.5e0) + 101.0e0, 0) AS INTEGER)
  WHEN mean_pm25 <= 150.4e0 THEN CAST(round_even((49.0e0 / (150.4e0 - 55.5e0)) * (mean_pm25 - 55.5e0) + 151.0e0, 0) AS INTEGER)
  WHEN mean_pm25 <= 250.4e0 THEN CAST(round_even((99.0e0 / (250.4e0 - 150.5e0)) * (mean_pm25 - 150.5e0) + 201.0e0, 0) AS INTEGER)
  WHEN mean_pm25 <= 500.4e0 THEN CAST(round_even((199.0e0 / (500.4e0 - 250.5e0)) * (mean_pm25 - 250.5e0) + 301.0e0, 0) AS INTEGER)
  ELSE 501 END AS aqi FROM d
