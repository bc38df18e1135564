WITH registry AS (
  SELECT c, s, min(county_name) AS county_name, min(state_name) AS state_name
  FROM (SELECT *, lower(nfc_normalize(trim(county_name))) AS c, lower(nfc_normalize(trim(state_name))) AS s FROM counties)
  GROUP BY c, s HAVING count(*) = 1
),
parsed AS (SELECT CASE
    WHEN regexp_matches(trim(obs_date, E' \t\n\r'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      THEN CAST(try_strptime(trim(obs_date, E' \t\n\r'), '%Y-%m-%d') AS DATE)
    WHEN regexp_matches(trim(obs_date, E' \t\n\r'), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
      THEN CAST(try_strptime(trim(obs_date, E' \t\n\r'), '%m/%d/%Y') AS DATE)
  END AS date, * FROM observations),
clean AS (
  SELECT date, r.county_name AS county, r.state_name AS state,
    CASE WHEN daily_aqi IS NULL OR isnan(daily_aqi) THEN CAST(CASE WHEN pm25 IS NULL OR isnan(pm25) THEN NULL
  WHEN pm25 <= 12.0e0 THEN CAST(round_even((50.0e0 / (12.0e0 - 0.0e0)) * (pm25 - 0.0e0) + 0.0e0, 0) AS INTEGER)
  WHEN pm25 <= 35.4e0 THEN CAST(round_even((49.0e0 / (35.4e0 - 12.1e0)) * (pm25 - 12.1e0) + 51.0e0, 0) AS INTEGER)
  WHEN pm25 <= 55.4e0 THEN CAST(round_even((49.0e0 / (55.4e0 - 35.5e0)) * (pm25 - 35.5e0) + 101.0e0, 0) AS INTEGER)
  WHEN pm25 <= 150.4e0 THEN CAST(round_even((49.0e0 / (150.4e0 - 55.5e0)) * (pm25 - 55.5e0) + 151.0e0, 0) AS INTEGER)
  WHEN pm25 <= 250.4e0 THEN CAST(round_even((99.0e0 / (250.4e0 - 150.5e0)) * (pm25 - 150.5e0) + 201.0e0, 0) AS INTEGER)
  WHEN pm25 <= 500.4e0 THEN CAST(round_even((199.0e0 / (500.4e0 - 250.5e0)) * (pm25 - 250.5e0) + 301.0e0, 0) AS INTEGER)
  ELSE 501 END AS DOUBLE) ELSE daily_aqi END AS daily_aqi,
    site_latitude, site_longitude, source, site_code, poc, pm25, units, daily_obs_count, percent_complete, aqs_parameter_code,
    aqs_parameter_desc, cbsa_code, cbsa_name, p.state_code, p.county_code, site_name
  FROM parsed p JOIN registry r ON lower(nfc_normalize(trim(p.county))) = r.c AND lower(nfc_normalize(trim(p.state))) = r.s
)
SELECT *, count(*) AS n_copies FROM clean WHERE date IS NOT NULL AND daily_aqi IS NOT NULL GROUP BY ALL
