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
  SELECT f.*, CAST(timezone(z.tz, f.ts) AS DATE) AS day FROM first_arrival f JOIN zones z ON f.site_id = z.site_id
),
j2 AS (
  SELECT j.*, timezone(z.tz, CAST(j.day + 1 AS TIMESTAMP)) AS day_end FROM j JOIN zones z ON j.site_id = z.site_id
)
SELECT site_id, day, count(*) AS n_dropped, max(epoch(received_at) - epoch(day_end)) / 3600.0e0 AS max_delay_hours
FROM j2
WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND prev_max IS NOT NULL AND day_end <= prev_max - INTERVAL 2 HOURS
GROUP BY site_id, day
