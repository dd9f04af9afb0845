SELECT x, y
FROM ${located_vehicles} AS vehicle
SEMI JOIN ${cities_without_stations} AS unserved ON unserved.state = vehicle.state AND city_upper = upper(city)
