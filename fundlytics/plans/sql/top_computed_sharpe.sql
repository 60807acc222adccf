-- fifteen highest computed Sharpe ratios
SELECT amfi_code, scheme_name, category, sharpe_ratio FROM fund_metrics_report
ORDER BY sharpe_ratio DESC NULLS LAST, amfi_code LIMIT 15
