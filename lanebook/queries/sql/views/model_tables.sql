SELECT unnest([
    'vehicles', 'stations', 'employees', 'station_employees', 'inspections', 'defects',
    'inspection_defects'
]) AS table_name
