WITH RECURSIVE typed AS (
  SELECT d AS date, county, state, daily_aqi, site_latitude, site_longitude, source, site_code, poc, pm25, units, daily_obs_count, percent_complete, aqs_parameter_code, aqs_parameter_desc, cbsa_code, cbsa_name, state_code, county_code, site_name
  FROM (SELECT CASE
    WHEN regexp_matches(trim(obs_date, E' \t\n\r'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN CAST(try_strptime(trim(obs_date, E' \t\n\r'), '%Y-%m-%d') AS DATE)
    WHEN regexp_matches(trim(obs_date, E' \t\n\r'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
      THEN CAST(try_strptime(trim(obs_date, E' \t\n\r'), '%m/%d/%Y') AS DATE)
  END AS d, * FROM observations)
  WHERE d IS NOT NULL
),
cd AS (
  SELECT county, date, CAST(sum(CAST(daily_aqi AS DECIMAL(38,12))) AS DOUBLE) / count(daily_aqi) AS aqi, count(*) AS n_rows
  FROM typed GROUP BY county, date
),
tg AS (SELECT DISTINCT county, DATE '2024-12-01' AS as_of FROM cd),
lb AS (SELECT tg.county, tg.as_of, CAST(tg.as_of - CAST(k AS INTEGER) AS DATE) AS day FROM tg, range(1, 8) t(k)),
lbv AS (SELECT lb.*, cd.aqi FROM lb LEFT JOIN cd ON cd.county = lb.county AND cd.date = lb.day AND cd.aqi IS NOT NULL),
filled AS (
  SELECT county, as_of, day,
    coalesce(last_value(aqi IGNORE NULLS) OVER (PARTITION BY county, as_of ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 50.0e0) AS fv
  FROM lbv
),
win AS (SELECT county, as_of, list(fv ORDER BY day) AS wv FROM filled GROUP BY county, as_of),
steps AS (
  SELECT county, as_of, 0 AS h, wv AS w, CAST(NULL AS DOUBLE) AS p FROM win
  UNION ALL
  SELECT county, as_of, h + 1, list_concat(w[2:7], [((CASE WHEN (w)[7] <= 100.5e0 THEN (CASE WHEN ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0 <= 60.25e0 THEN 40.0e0 ELSE 85.0e0 END) ELSE (CASE WHEN (w)[7] <= 140.5e0 THEN 125.0e0 ELSE 150.0e0 END) END) + (CASE WHEN ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0 <= 120.25e0 THEN (CASE WHEN (w)[6] <= 70.5e0 THEN 55.0e0 ELSE 110.0e0 END) ELSE 140.0e0 END) + (CASE WHEN sqrt(((((w)[1]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[1]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[2]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[2]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[3]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[3]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[4]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[4]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[5]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[5]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[6]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[6]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[7]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[7]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0)) / 7.0e0) <= 20.75e0 THEN (CASE WHEN (w)[1] <= 130.5e0 THEN 70.0e0 ELSE 135.0e0 END) ELSE 100.0e0 END)) / 3.0e0]), ((CASE WHEN (w)[7] <= 100.5e0 THEN (CASE WHEN ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0 <= 60.25e0 THEN 40.0e0 ELSE 85.0e0 END) ELSE (CASE WHEN (w)[7] <= 140.5e0 THEN 125.0e0 ELSE 150.0e0 END) END) + (CASE WHEN ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0 <= 120.25e0 THEN (CASE WHEN (w)[6] <= 70.5e0 THEN 55.0e0 ELSE 110.0e0 END) ELSE 140.0e0 END) + (CASE WHEN sqrt(((((w)[1]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[1]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[2]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[2]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[3]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[3]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[4]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[4]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[5]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[5]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[6]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[6]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) + (((w)[7]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0) * (((w)[7]) - ((w)[1] + (w)[2] + (w)[3] + (w)[4] + (w)[5] + (w)[6] + (w)[7]) / 7.0e0)) / 7.0e0) <= 20.75e0 THEN (CASE WHEN (w)[1] <= 130.5e0 THEN 70.0e0 ELSE 135.0e0 END) ELSE 100.0e0 END)) / 3.0e0 FROM steps WHERE h < 7
)
SELECT county, CAST(h AS INTEGER) AS h, CAST(as_of + (h - 1) AS DATE) AS target_date, CAST(as_of + h AS DATE) AS display_date,
  p AS predicted_aqi, CAST(trunc(p) AS INTEGER) AS reported_aqi
FROM steps WHERE h >= 1
