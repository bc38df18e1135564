SELECT obs_date, site_code, poc, county, daily_aqi, pm25, copies FROM (
  SELECT obs_date, county, state, daily_aqi, site_latitude, site_longitude, source, site_code, poc, pm25, units, daily_obs_count, percent_complete, aqs_parameter_code, aqs_parameter_desc, cbsa_code, cbsa_name, state_code, county_code, site_name, count(*) AS copies FROM observations
  GROUP BY obs_date, county, state, daily_aqi, site_latitude, site_longitude, source, site_code, poc, pm25, units, daily_obs_count, percent_complete, aqs_parameter_code, aqs_parameter_desc, cbsa_code, cbsa_name, state_code, county_code, site_name
) WHERE copies >= 2
