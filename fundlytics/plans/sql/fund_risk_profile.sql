-- scorecard rows with their VaR/CVaR and sector HHI
SELECT s.amfi_code, s.scheme_name, s.fund_score, v.var_95_daily_pct, v.cvar_95_daily_pct, v.var_95_annualised_pct,
       h.hhi, h.concentration
FROM fund_scorecard s
LEFT JOIN var_cvar_report v ON v.amfi_code = s.amfi_code
LEFT JOIN sector_hhi h ON h.amfi_code = s.amfi_code
