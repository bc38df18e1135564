WITH typed AS (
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
)
SELECT county, CASE WHEN CAST(trunc(aqi) AS INTEGER) <= 50 THEN 'Good' WHEN CAST(trunc(aqi) AS INTEGER) <= 100 THEN 'Moderate' WHEN CAST(trunc(aqi) AS INTEGER) <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN CAST(trunc(aqi) AS INTEGER) <= 200 THEN 'Unhealthy' WHEN CAST(trunc(aqi) AS INTEGER) <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category, count(*) AS n_days
FROM cd WHERE aqi IS NOT NULL GROUP BY ALL
