SELECT row_number() OVER (ORDER BY min(src_order)) AS station_id, station_name, station_code
FROM usable_records
GROUP BY station_name, station_code
