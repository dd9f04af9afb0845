-- Each conformed request with what keeps it out of the station state, if anything.
SELECT conformed.*,
       CASE WHEN NOT accepted THEN 'REFUSED'
            WHEN station_id IN (SELECT station_id FROM station_source)
                 OR row_number() OVER (PARTITION BY station_id ORDER BY received_at, insert_id) > 1 THEN 'DUPLICATE'
            WHEN station_id IN (SELECT station_id FROM station_state) THEN 'IGNORED' END AS obstacle
FROM ${station_inserts_conform} AS conformed JOIN station_inserts USING (insert_id)
