SELECT rank_no, station_code, n FROM station_curve
