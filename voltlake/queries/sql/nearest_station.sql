-- Compares each location with every station in its band of latitude; 50 km are less than half a degree.
WITH locations AS (
    SELECT vehicle_location, x, y, count(*) AS registrations FROM ${located_vehicles} GROUP BY ALL
), distances AS (
    SELECT vehicle_location, station_id, 2 * 6371 * asin(least(1, sqrt(
               sin(radians(latitude - y) / 2) ^ 2
               + cos(radians(y)) * cos(radians(latitude)) * sin(radians(longitude - x) / 2) ^ 2))) AS distance_km
    FROM locations JOIN ${stations_dimension} ON latitude::double BETWEEN y - 0.5 AND y + 0.5
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 AND distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY vehicle_location ORDER BY round(distance_km, 9), station_id) = 1
)
SELECT vehicle_location, registrations, station_id, distance_km
FROM locations LEFT JOIN distances USING (vehicle_location)
