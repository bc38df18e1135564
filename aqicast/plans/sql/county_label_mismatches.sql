WITH zones AS (
  SELECT s.site_id, s.county_id, s.aqs_code, s.latitude, s.longitude, c.county_name, c.state_name, c.tz
  FROM monitor_sites s JOIN counties c ON s.county_id = c.county_id
)
SELECT r.county AS label, z.county_name,
  lower(trim(nfc_normalize(r.county))) = lower(trim(nfc_normalize(z.county_name))) AS normalized_match,
  count(*) AS n_rows
FROM hourly_readings r JOIN zones z ON r.site_id = z.site_id
WHERE r.county <> z.county_name
GROUP BY r.county, z.county_name
