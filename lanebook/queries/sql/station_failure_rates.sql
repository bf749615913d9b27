SELECT * FROM supported_stations
