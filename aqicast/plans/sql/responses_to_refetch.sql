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
  SELECT pe.payload_id, pe.site_id, pe.request_date, pe.fetched_at, count(vals.v) AS n_values, CAST(sum(CAST(vals.v AS DECIMAL(38,12))) AS DOUBLE) / count(vals.v) AS mean_pm25
  FROM pe LEFT JOIN vals ON vals.payload_id = pe.payload_id GROUP BY ALL
),
zones AS (
  SELECT s.site_id, s.county_id, s.aqs_code, s.latitude, s.longitude, c.county_name, c.state_name, c.tz
  FROM monitor_sites s JOIN counties c ON s.county_id = c.county_id
),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-09-01', DATE '2024-11-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
bounds AS (
  SELECT z.site_id, days.day,
    CAST(epoch(timezone(z.tz, CAST(days.day AS TIMESTAMP))) AS BIGINT) AS start_epoch,
    CAST(epoch(timezone(z.tz, CAST(days.day + 1 AS TIMESTAMP))) AS BIGINT) AS end_epoch
  FROM zones z, days
)
SELECT b.site_id, b.day, b.start_epoch, b.end_epoch, count(p.payload_id) AS n_tries,
  arg_max(p.status_code, struct_pack(f := p.fetched_at, i := p.payload_id)) AS last_status
FROM bounds b LEFT JOIN pollution_payloads p ON p.site_id = b.site_id AND p.request_date = b.day
WHERE b.site_id IN (SELECT site_id FROM pollution_payloads)
  AND NOT EXISTS (FROM pm WHERE pm.site_id = b.site_id AND pm.request_date = b.day AND pm.n_values > 0)
GROUP BY ALL
