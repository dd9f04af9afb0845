SELECT state, county, count(*) AS years_used, sum(n)::bigint AS registrations,
       exp(regr_slope(ln(n), model_year)) AS growth_factor,
       exp(avg(ln(n)) + regr_slope(ln(n), model_year) * (2026 - avg(model_year))) AS forecast_2026
FROM (
    SELECT state, county, model_year, count(*) AS n
    FROM ${registrations_fact}
    WHERE model_year BETWEEN 2010 AND 2025
    GROUP BY ALL
)
GROUP BY state, county
HAVING years_used >= 3
