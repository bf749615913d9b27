SELECT * FROM keyed_stations
