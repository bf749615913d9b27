SELECT src_order, make_1 AS make, model_2 AS model,
    make_1 IS DISTINCT FROM t.make OR model_2 IS DISTINCT FROM t.model AS changed
FROM catalogue_trace t
