WITH RECURSIVE zones AS (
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
tg AS (SELECT DISTINCT site_id, as_of FROM forecast_requests),
lb AS (
  SELECT tg.site_id, tg.as_of, k, CAST(tg.as_of - CAST(k AS INTEGER) AS DATE) AS day
  FROM tg, range(1, 8) t(k)
),
lbv AS (
  SELECT lb.*, CAST(sda.aqi AS DOUBLE) AS aqi FROM lb LEFT JOIN sda ON sda.site_id = lb.site_id AND sda.day = lb.day
),
filled AS (
  SELECT site_id, as_of, day, aqi,
    coalesce(last_value(aqi IGNORE NULLS) OVER (PARTITION BY site_id, as_of ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 50.0e0) AS fv
  FROM lbv
),
win AS (
  SELECT site_id, as_of, list(fv ORDER BY day) AS wv, CAST(count(aqi) AS INTEGER) AS n_present FROM filled GROUP BY site_id, as_of
),
req AS (SELECT DISTINCT site_id, as_of, horizon FROM forecast_requests WHERE horizon >= 1),
steps AS (
  SELECT req.site_id, req.as_of, req.horizon, 0 AS h, win.wv AS w, CAST(NULL AS DOUBLE) AS p
  FROM req JOIN win ON win.site_id = req.site_id AND win.as_of = req.as_of
  UNION ALL
  SELECT site_id, as_of, horizon, h + 1, list_concat(w[2:7], [((CASE WHEN (w)[7] <= 100.5e0 THEN (CASE WHEN ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0 <= 60.25e0 THEN 40.0e0 ELSE 85.0e0 END) ELSE (CASE WHEN (w)[7] <= 140.5e0 THEN 125.0e0 ELSE 150.0e0 END) END) + (CASE WHEN ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0 <= 120.25e0 THEN (CASE WHEN (w)[6] <= 70.5e0 THEN 55.0e0 ELSE 110.0e0 END) ELSE 140.0e0 END) + (CASE WHEN sqrt(((((w)[1]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[1]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[2]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[2]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[3]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[3]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[4]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[4]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[5]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[5]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[6]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[6]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[7]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[7]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0)) / 7.0e0) <= 20.75e0 THEN (CASE WHEN (w)[1] <= 130.5e0 THEN 70.0e0 ELSE 135.0e0 END) ELSE 100.0e0 END)) / 3.0e0]), ((CASE WHEN (w)[7] <= 100.5e0 THEN (CASE WHEN ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0 <= 60.25e0 THEN 40.0e0 ELSE 85.0e0 END) ELSE (CASE WHEN (w)[7] <= 140.5e0 THEN 125.0e0 ELSE 150.0e0 END) END) + (CASE WHEN ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0 <= 120.25e0 THEN (CASE WHEN (w)[6] <= 70.5e0 THEN 55.0e0 ELSE 110.0e0 END) ELSE 140.0e0 END) + (CASE WHEN sqrt(((((w)[1]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[1]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[2]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[2]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[3]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[3]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[4]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[4]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[5]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[5]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[6]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[6]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[7]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[7]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0)) / 7.0e0) <= 20.75e0 THEN (CASE WHEN (w)[1] <= 130.5e0 THEN 70.0e0 ELSE 135.0e0 END) ELSE 100.0e0 END)) / 3.0e0
  FROM steps WHERE h < horizon
),
fc AS (
  SELECT site_id, as_of, horizon, CAST(h AS INTEGER) AS h, CAST(as_of + (h - 1) AS DATE) AS target_date,
    CAST(as_of + h AS DATE) AS display_date, p AS predicted_aqi, CAST(trunc(p) AS INTEGER) AS reported_aqi
  FROM steps WHERE h >= 1
),
pairs AS (
  SELECT fc.h, fc.predicted_aqi - sda.aqi AS err,
    (CASE WHEN fc.reported_aqi <= 50 THEN 'Good' WHEN fc.reported_aqi <= 100 THEN 'Moderate' WHEN fc.reported_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN fc.reported_aqi <= 200 THEN 'Unhealthy' WHEN fc.reported_aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END) = (CASE WHEN sda.aqi <= 50 THEN 'Good' WHEN sda.aqi <= 100 THEN 'Moderate' WHEN sda.aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN sda.aqi <= 200 THEN 'Unhealthy' WHEN sda.aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END) AS hit
  FROM fc JOIN sda ON sda.site_id = fc.site_id AND sda.day = fc.target_date
)
SELECT h, count(*) AS n_pairs, avg(abs(err)) AS mae, avg(err) AS bias, avg(CAST(hit AS DOUBLE)) AS category_hit_rate
FROM pairs GROUP BY h
