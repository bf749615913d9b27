SELECT * FROM keyed_inspections
