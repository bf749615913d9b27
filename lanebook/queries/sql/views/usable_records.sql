-- The records that cleaning keeps.
SELECT * FROM inspection_records WHERE model <> '' AND body_type <> ''
