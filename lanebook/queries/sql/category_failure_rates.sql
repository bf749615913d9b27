SELECT category, fail_rate, n,
    printf('%.1f%%', round_even(1000 * n_failed / nullif(n_judged, 0), 0) / 10) AS label,
    (row_number() OVER (ORDER BY fail_rate DESC, category))::INT AS sort_no
FROM supported_categories
