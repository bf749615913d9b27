SELECT *, false AS is_new FROM stored_vehicles
UNION ALL
SELECT *, true FROM cleaned_vehicles ANTI JOIN stored_vehicles USING (vehicle_id)
