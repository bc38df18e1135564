WITH zones AS (
  SELECT s.site_id, s.county_id, s.aqs_code, s.latitude, s.longitude, c.county_name, c.state_name, c.tz
  FROM monitor_sites s JOIN counties c ON s.county_id = c.county_id
),
dr AS (SELECT DISTINCT reading_id, site_id, ts, pm25 FROM hourly_readings),
v AS (
  SELECT dr.reading_id, dr.site_id, dr.pm25, z.county_id, z.county_name, CAST(timezone(z.tz, dr.ts) AS DATE) AS day
  FROM dr JOIN zones z ON dr.site_id = z.site_id
  WHERE dr.pm25 IS NOT NULL AND NOT isnan(dr.pm25)
)
SELECT county_id, day, CAST(count(DISTINCT site_id) AS DOUBLE) AS approx_sites FROM v GROUP BY county_id, day
