SELECT state, county, city, count(*) AS records, count(DISTINCT vin) AS approx_vins
FROM ${clean_fields}
GROUP BY ALL
