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
sd AS (SELECT DISTINCT site_id, day FROM v),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-09-01', DATE '2024-11-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
miss AS (
  SELECT z.site_id, days.day FROM zones z, days
  WHERE NOT EXISTS (SELECT 1 FROM sd WHERE sd.site_id = z.site_id AND sd.day = days.day)
),
runs AS (
  SELECT site_id, day, day - CAST(row_number() OVER (PARTITION BY site_id ORDER BY day) AS INTEGER) AS grp FROM miss
)
SELECT site_id, day, CAST(count(*) OVER (PARTITION BY site_id, grp) AS INTEGER) AS gap_length FROM runs
