SELECT * EXCLUDE (last_updated, merged_at),
       CASE WHEN power_level_kw >= 150 THEN 'DC Fast Charging'
            WHEN power_level_kw >= 20 THEN 'Level 2 Fast'
            ELSE 'Level 2 Standard' END AS charging_tier,
       merged_at AS last_updated_at
FROM ${stations_silver}
