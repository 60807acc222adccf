-- funds with an expense ratio strictly below 1 percent
SELECT amfi_code, scheme_name, fund_house, expense_ratio_pct FROM clean_fund_master
WHERE expense_ratio_pct < 1.0 ORDER BY expense_ratio_pct, amfi_code
