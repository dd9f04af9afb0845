SELECT vin, dol_vehicle_id, make, model, model_year, ev_type, cafv_eligibility, electric_range, base_msrp,
       city, county, state, zip_code, legislative_district, electric_utility, census_tract, vehicle_location,
       CASE WHEN ev_type = 'Battery Electric Vehicle (BEV)' THEN 'BEV' ELSE 'PHEV' END AS ev_type_short,
       coalesce(contains(cafv_eligibility, 'Eligible'), false) AS is_cafv_eligible,
       loaded_at AS registered_at
FROM ${registrations_silver}
