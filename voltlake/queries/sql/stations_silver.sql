SELECT station_id, trim(station_name, ' ') AS station_name,
       array_to_string(list_transform(
           regexp_extract_all(lower(trim(city, ' ')), '[^\t-\r -&(-/:-@\[-`{-~]+|(?s:.)|^$'),
           lambda word: upper(word[1]) || word[2:]), '') AS city,
       upper(trim(county, ' ')) AS county, upper(state) AS state, trim(zip_code, ' ') AS zip_code,
       upper(connector_type) AS connector_type, power_level_kw, trim(network, ' ') AS network, num_ports,
       upper(status) AS station_status, latitude, longitude, last_updated, merged_at
FROM ${station_state}
WHERE NOT is_deleted AND station_id IS NOT NULL AND power_level_kw BETWEEN 1 AND 500
