-- composite score from average-tie percentile ranks of the rounded metrics (1 dp, halves to even)
WITH long AS (
    SELECT amfi_code, 'cagr' AS metric, cagr_pct AS v FROM fund_metrics_report WHERE cagr_pct IS NOT NULL
    UNION ALL SELECT amfi_code, 'sharpe', sharpe_ratio FROM fund_metrics_report WHERE sharpe_ratio IS NOT NULL
    UNION ALL SELECT amfi_code, 'alpha', alpha FROM fund_metrics_report WHERE alpha IS NOT NULL
    UNION ALL SELECT amfi_code, 'expense', -expense_ratio_pct FROM fund_metrics_report WHERE expense_ratio_pct IS NOT NULL
    UNION ALL SELECT amfi_code, 'drawdown', max_drawdown_pct FROM fund_metrics_report WHERE max_drawdown_pct IS NOT NULL
), ranked AS (
    SELECT amfi_code, metric,
           (rank() OVER (PARTITION BY metric ORDER BY v) - 1
            + (count(*) OVER (PARTITION BY metric, v) + 1) / 2.0) / count(*) OVER (PARTITION BY metric) AS pct
    FROM long
), wide AS (
    SELECT amfi_code,
           max(CASE WHEN metric = 'cagr' THEN pct END) AS c,
           max(CASE WHEN metric = 'sharpe' THEN pct END) AS s,
           max(CASE WHEN metric = 'alpha' THEN pct END) AS a,
           max(CASE WHEN metric = 'expense' THEN pct END) AS e,
           max(CASE WHEN metric = 'drawdown' THEN pct END) AS d
    FROM ranked GROUP BY amfi_code
)
SELECT r.amfi_code, r.scheme_name, r.fund_house, r.category, r.sub_category, r.cagr_pct, r.sharpe_ratio,
       r.alpha, r.beta, r.max_drawdown_pct, r.expense_ratio_pct,
       round_even(100.0 * (0.30 * w.c + 0.25 * w.s + 0.20 * w.a + 0.15 * w.e + 0.10 * w.d) * 10, 0) / 10 + 0.0 AS fund_score
FROM fund_metrics_report r LEFT JOIN wide w ON w.amfi_code = r.amfi_code
