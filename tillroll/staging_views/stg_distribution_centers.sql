SELECT id AS distribution_center_id, name AS distribution_center_name,
  nullif(regexp_extract(name, r'^(.*)\s\S+\s*$', 1), '') AS dc_city, nullif(regexp_extract(name, r'(\S+)\s*$', 1), '') AS dc_state,
  latitude, longitude, distribution_center_geom AS dc_geom
FROM {raw}.distribution_centers
