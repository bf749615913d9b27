WITH span AS (
    SELECT min(fail_rate) AS lo, (max(fail_rate) - lo) / 29 AS width FROM supported_stations
), bins AS (
    SELECT bin_no::INT AS bin_no, width,
        lo + (bin_no - 0.5) * width AS lower_edge, lo + (bin_no + 0.5) * width AS upper_edge
    FROM span, range(30) numbers (bin_no)
    WHERE width > 0 OR width = 0 AND bin_no = 0
)
SELECT bin_no, lower_edge, upper_edge, count(fail_rate) AS n
FROM bins
LEFT JOIN supported_stations ON width = 0 OR fail_rate > lower_edge AND fail_rate <= upper_edge
GROUP BY ALL
