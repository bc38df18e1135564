WITH vals AS (SELECT DISTINCT daily_aqi FROM observations WHERE daily_aqi IS NOT NULL)
SELECT daily_aqi, CAST(trunc(daily_aqi) AS INTEGER) AS reported_aqi,
  CASE WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 50 THEN 'Good' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 100 THEN 'Moderate' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 200 THEN 'Unhealthy' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category,
  CASE WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 50 THEN 'Green' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 100 THEN 'Yellow' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 150 THEN 'Orange' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 200 THEN 'Red' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 300 THEN 'Purple' ELSE 'Maroon' END AS colour,
  CASE WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 50 THEN '#2b9348' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 100 THEN '#f7d44c' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 150 THEN '#f89938' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 200 THEN '#f26666' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 300 THEN '#a37ac4' ELSE '#931f1f' END AS background,
  CASE WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 50 THEN 'white' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 100 THEN 'yellow' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 150 THEN 'black' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 200 THEN 'white' WHEN CAST(trunc(daily_aqi) AS INTEGER) <= 300 THEN 'white' ELSE 'white' END AS text_colour
FROM vals
