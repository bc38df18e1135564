WITH p AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS readable
  FROM pollution_payloads
),
pe AS (
  SELECT p.*, CASE WHEN readable THEN json_extract(body, '$.list') END AS lst FROM p
),
usable AS (
  SELECT *, status_code = 200 AND lst IS NOT NULL AND json_type(lst) = 'ARRAY' AND json_array_length(lst) > 0 AS ok FROM pe
),
ent AS (
  SELECT payload_id, site_id, request_date, fetched_at, CAST(generate_subscripts(CAST(lst AS JSON[]), 1) - 1 AS INTEGER) AS pos,
    unnest(CAST(lst AS JSON[])) AS e
  FROM usable WHERE ok
)
SELECT payload_id, site_id, request_date, fetched_at, pos,
  to_timestamp(CAST(json_extract(e, '$.dt') AS BIGINT)) AS entry_ts,
  CAST(json_extract(e, '$.components.pm2_5') AS DOUBLE) AS pm25
FROM ent
UNION ALL
SELECT payload_id, site_id, request_date, fetched_at, NULL, NULL, NULL FROM usable WHERE NOT ok
