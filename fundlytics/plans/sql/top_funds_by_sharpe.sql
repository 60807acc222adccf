-- five highest supplied Sharpe ratios
SELECT amfi_code, scheme_name, fund_house, sharpe_ratio, return_3yr_pct FROM clean_scheme_performance
ORDER BY sharpe_ratio DESC NULLS LAST, amfi_code, return_3yr_pct DESC NULLS LAST LIMIT 5
