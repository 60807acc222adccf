-- ten deepest computed drawdowns
SELECT amfi_code, scheme_name, max_drawdown_pct FROM fund_metrics_report
ORDER BY max_drawdown_pct NULLS LAST, amfi_code LIMIT 10
