SELECT * FROM cleaned_vehicles
