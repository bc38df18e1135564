WITH zones AS (
  SELECT s.site_id, s.county_id, s.aqs_code, s.latitude, s.longitude, c.county_name, c.state_name, c.tz
  FROM monitor_sites s JOIN counties c ON s.county_id = c.county_id
),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-09-01', DATE '2024-11-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT z.site_id, days.day,
  CAST(epoch(timezone(z.tz, CAST(days.day AS TIMESTAMP))) AS BIGINT) AS start_epoch,
  CAST(epoch(timezone(z.tz, CAST(days.day + 1 AS TIMESTAMP))) AS BIGINT) AS end_epoch
FROM zones z, days
