WITH p AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS readable
  FROM pollution_payloads
),
pe AS (
  SELECT p.*, CASE WHEN readable THEN json_extract(body, '$.list') END AS lst FROM p
),
vals AS (
  SELECT payload_id, CAST(json_extract(e, '$.components.pm2_5') AS DOUBLE) AS v
  FROM (SELECT payload_id, unnest(CAST(lst AS JSON[])) AS e FROM pe WHERE lst IS NOT NULL AND json_type(lst) = 'ARRAY')
),
pm AS (
  SELECT pe.payload_id, pe.site_id, pe.request_date, pe.fetched_at, count(vals.v) AS n_values,
    CAST(sum(CAST(vals.v AS DECIMAL(38,12))) AS DOUBLE) / count(vals.v) AS mean_pm25
  FROM pe LEFT JOIN vals ON vals.payload_id = pe.payload_id GROUP BY ALL
),
pick AS (
  SELECT site_id, request_date,
    arg_min(mean_pm25, struct_pack(f := fetched_at, i := payload_id)) FILTER (WHERE n_values > 0) AS payload_pm25
  FROM pm GROUP BY site_id, request_date
),
pa AS (SELECT site_id, request_date AS day, payload_pm25, CASE WHEN payload_pm25 IS NULL OR isnan(payload_pm25) THEN NULL
  WHEN payload_pm25 <= 12.0e0 THEN CAST(round_even((50.0e0 / (12.0e0 - 0.0e0)) * (payload_pm25 - 0.0e0) + 0.0e0, 0) AS INTEGER)
  WHEN payload_pm25 <= 35.4e0 THEN CAST(round_even((49.0e0 / (35.4e0 - 12.1e0)) * (payload_pm25 - 12.1e0) + 51.0e0, 0) AS INTEGER)
  WHEN payload_pm25 <= 55.4e0 THEN CAST(round_even((49.0e0 / (55.4e0 - 35.5e0)) * (payload_pm25 - 35.5e0) + 101.0e0, 0) AS INTEGER)
  WHEN payload_pm25 <= 150.4e0 THEN CAST(round_even((49.0e0 / (150.4e0 - 55.5e0)) * (payload_pm25 - 55.5e0) + 151.0e0, 0) AS INTEGER)
  WHEN payload_pm25 <= 250.4e0 THEN CAST(round_even((99.0e0 / (250.4e0 - 150.5e0)) * (payload_pm25 - 150.5e0) + 201.0e0, 0) AS INTEGER)
  WHEN payload_pm25 <= 500.4e0 THEN CAST(round_even((199.0e0 / (500.4e0 - 250.5e0)) * (payload_pm25 - 250.5e0) + 301.0e0, 0) AS INTEGER)
  ELSE 501 END AS payload_aqi FROM pick WHERE payload_pm25 IS NOT NULL),
zones AS (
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
SELECT pa.site_id, pa.day, pa.payload_pm25, pa.payload_aqi, sda.mean_pm25 AS readings_pm25, sda.aqi AS readings_aqi,
  pa.payload_aqi - sda.aqi AS diff
FROM pa JOIN sda ON sda.site_id = pa.site_id AND sda.day = pa.day
