-- ten most negative computed daily VaR values, with CVaR
SELECT amfi_code, scheme_name, var_95_daily_pct, cvar_95_daily_pct FROM fund_metrics_report
ORDER BY var_95_daily_pct NULLS LAST, amfi_code LIMIT 10
