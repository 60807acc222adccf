-- percent return of every index over the union of all index dates, closes padded forward
WITH cal AS (
    SELECT DISTINCT date FROM clean_benchmark_indices
), idx AS (
    SELECT DISTINCT index_name FROM clean_benchmark_indices
), grid AS (
    SELECT i.index_name, c.date, b.close_value AS close
    FROM idx i CROSS JOIN cal c
    LEFT JOIN clean_benchmark_indices b ON b.index_name = i.index_name AND b.date = c.date
), padded AS (
    SELECT index_name, date,
           last_value(close IGNORE NULLS) OVER (
               PARTITION BY index_name ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
    FROM grid
)
SELECT index_name, date, (p / lag(p) OVER (PARTITION BY index_name ORDER BY date) - 1) * 100 AS return_pct
FROM padded
