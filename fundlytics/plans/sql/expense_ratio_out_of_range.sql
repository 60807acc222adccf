-- performance rows whose expense ratio is outside 0.1-2.5 percent
SELECT amfi_code, scheme_name, expense_ratio_pct
FROM clean_scheme_performance
WHERE expense_ratio_pct < 0.1 OR expense_ratio_pct > 2.5
