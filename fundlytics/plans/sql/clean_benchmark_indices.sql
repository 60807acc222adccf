-- cleaned index closes: first row per (index, date), then positive closes only
SELECT date, index_name, close_value
FROM (
    SELECT * FROM benchmark_indices
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY index_name, date ORDER BY line_no) = 1
)
WHERE close_value > 0 AND NOT isnan(close_value)
