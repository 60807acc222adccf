-- one-row summary of the metrics run with the best-scored fund
WITH best AS (
    SELECT scheme_name, fund_score FROM fund_scorecard WHERE fund_score IS NOT NULL
    ORDER BY fund_score DESC, amfi_code LIMIT 1
)
SELECT count(*) AS funds_analysed,
       round_even(avg(cagr_pct) * 100, 0) / 100 + 0.0 AS avg_cagr_pct,
       round_even(avg(sharpe_ratio) * 100, 0) / 100 + 0.0 AS avg_sharpe_ratio,
       round_even(avg(sortino_ratio) * 100, 0) / 100 + 0.0 AS avg_sortino_ratio,
       round_even(avg(max_drawdown_pct) * 100, 0) / 100 + 0.0 AS avg_max_drawdown_pct,
       (SELECT scheme_name FROM best) AS best_scheme_name,
       (SELECT fund_score FROM best) AS best_fund_score
FROM fund_metrics_report
