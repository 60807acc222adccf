-- growth of 100 for the five top-scored funds and NIFTY100, each rebased at its first row
WITH top AS (
    SELECT amfi_code, substr(scheme_name, 1, 35) AS label FROM fund_scorecard
    ORDER BY fund_score DESC NULLS LAST, amfi_code LIMIT 5
)
SELECT t.label, n.amfi_code, n.date,
       n.nav / first_value(n.nav) OVER (PARTITION BY n.amfi_code ORDER BY n.date) * 100 AS value
FROM clean_nav_history n JOIN top t ON t.amfi_code = n.amfi_code
UNION ALL
SELECT 'NIFTY 100 (Benchmark)', CAST(NULL AS BIGINT), date,
       close_value / first_value(close_value) OVER (ORDER BY date) * 100
FROM clean_benchmark_indices WHERE index_name = 'NIFTY100'
