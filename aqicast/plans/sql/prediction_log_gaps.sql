WITH spans AS (SELECT site_id, min(target_date) AS lo, max(target_date) AS hi FROM prediction_log GROUP BY site_id),
days AS (SELECT site_id, CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date FROM spans),
miss AS (
  SELECT d.site_id, d.date FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM prediction_log l WHERE l.site_id = d.site_id AND l.target_date = d.date)
),
runs AS (SELECT site_id, date, date - CAST(row_number() OVER (PARTITION BY site_id ORDER BY date) AS INTEGER) AS grp FROM miss)
SELECT site_id, date, CAST(count(*) OVER (PARTITION BY site_id, grp) AS INTEGER) AS gap_length FROM runs
