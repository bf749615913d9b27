SELECT * FROM defect_entries WHERE model <> '' AND body_type <> ''
