WITH dr AS (SELECT DISTINCT reading_id, site_id, ts, pm25 FROM hourly_readings)
SELECT reading_id, site_id, ts, pm25, CASE WHEN pm25 IS NULL OR isnan(pm25) THEN NULL
  WHEN pm25 <= 12.0e0 THEN CAST(round_even((50.0e0 / (12.0e0 - 0.0e0)) * (pm25 - 0.0e0) + 0.0e0, 0) AS INTEGER)
  WHEN pm25 <= 35.4e0 THEN CAST(round_even((49.0e0 / (35.4e0 - 12.1e0)) * (pm25 - 12.1e0) + 51.0e0, 0) AS INTEGER)
  WHEN pm25 <= 55.4e0 THEN CAST(round_even((49.0e0 / (55.4e0 - 35.5e0)) * (pm25 - 35.5e0) + 101.0e0, 0) AS INTEGER)
  WHEN pm25 <= 150.4e0 THEN CAST(round_even((49.0e0 / (150.4e0 - 55.5e0)) * (pm25 - 55.5e0) + 151.0e0, 0) AS INTEGER)
  WHEN pm25 <= 250.4e0 THEN CAST(round_even((99.0e0 / (250.4e0 - 150.5e0)) * (pm25 - 150.5e0) + 201.0e0, 0) AS INTEGER)
  WHEN pm25 <= 500.4e0 THEN CAST(round_even((199.0e0 / (500.4e0 - 250.5e0)) * (pm25 - 250.5e0) + 301.0e0, 0) AS INTEGER)
  ELSE 501 END AS aqi FROM dr
