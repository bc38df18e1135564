WITH p AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS readable
  FROM pollution_payloads
),
pe AS (
  SELECT p.*, CASE WHEN readable THEN json_extract(body, '$.list') END AS lst FROM p
),
per AS (
  SELECT site_id, request_date, payload_id, status_code, body, readable,
    CASE WHEN readable AND lst IS NOT NULL AND json_type(lst) = 'ARRAY' THEN json_array_length(lst) ELSE 0 END AS n_list,
    lst
  FROM pe
),
ent AS (
  SELECT payload_id,
    count(*) AS n_entries,
    count(*) FILTER (WHERE json_extract(e, '$.components.pm2_5') IS NULL OR json_type(json_extract(e, '$.components.pm2_5')) = 'NULL') AS n_no
  FROM (SELECT payload_id, unnest(CAST(lst AS JSON[])) AS e FROM per WHERE n_list > 0)
  GROUP BY payload_id
),
days AS (SELECT site_id, request_date, count(*) AS n FROM pollution_payloads GROUP BY site_id, request_date)
SELECT per.site_id, count(*) AS n_payloads, count(DISTINCT per.request_date) AS n_days,
  count(*) FILTER (WHERE status_code <> 200 OR body IS NULL) AS n_failed,
  count(*) FILTER (WHERE body IS NOT NULL AND NOT readable) AS n_unparseable,
  count(*) FILTER (WHERE readable AND n_list = 0) AS n_empty,
  coalesce(sum(ent.n_entries), 0) AS n_entries,
  coalesce(sum(ent.n_no), 0) AS n_entries_no_pm25,
  (SELECT count(*) FROM days d WHERE d.site_id = per.site_id AND d.n > 1) AS n_refetched_days
FROM per LEFT JOIN ent ON ent.payload_id = per.payload_id
GROUP BY per.site_id
