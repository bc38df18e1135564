WITH zones AS (
  SELECT s.site_id, s.county_id, s.aqs_code, s.latitude, s.longitude, c.county_name, c.state_name, c.tz
  FROM monitor_sites s JOIN counties c ON s.county_id = c.county_id
),
rows_ AS (
  SELECT r.*, CAST(timezone(z.tz, r.ts) AS DATE) AS day, z.tz FROM hourly_readings r JOIN zones z ON r.site_id = z.site_id
),
counts AS (SELECT site_id, day, count(*) AS n_rows FROM rows_ GROUP BY site_id, day),
dist AS (SELECT DISTINCT reading_id, site_id, day, ts, pm25, received_at, tz FROM rows_),
stats AS (
  SELECT site_id, day, count(*) AS n_distinct,
    count(*) FILTER (WHERE pm25 IS NULL) AS n_null,
    count(*) FILTER (WHERE isnan(pm25)) AS n_nan,
    count(*) FILTER (WHERE pm25 < 0 AND NOT isnan(pm25)) AS n_negative,
    count(*) FILTER (WHERE pm25 > 500.4e0 AND NOT isnan(pm25)) AS n_over_scale,
    count(*) FILTER (WHERE received_at > timezone(tz, CAST(day + 1 AS TIMESTAMP)) + INTERVAL 2 HOURS) AS n_late,
    count(DISTINCT ts) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25)) AS n_hours
  FROM dist GROUP BY site_id, day
)
SELECT c.site_id, c.day, c.n_rows, s.n_distinct, s.n_null, s.n_nan, s.n_negative, s.n_over_scale, s.n_late, s.n_hours
FROM counts c JOIN stats s ON c.site_id = s.site_id AND c.day = s.day
