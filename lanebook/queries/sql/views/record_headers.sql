SELECT [
    'TEHNOYLEVAATUSPUNKT', 'PUNKTI_KOOD', 'TOOTAJA', 'YV_KUUPAEV', 'YLEVAATUSLIIK',
    'YLEVAATUSOTSUS', 'RIKKED', 'SOIDUK_ID', 'ESMANE_REG_AASTA', 'MARK', 'MUDEL', 'KATEGOORIA',
    'KERETYYP'
] AS expected
