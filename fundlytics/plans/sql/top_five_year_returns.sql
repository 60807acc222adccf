-- ten highest supplied five-year returns
SELECT amfi_code, scheme_name, category, return_5yr_pct FROM clean_scheme_performance
ORDER BY return_5yr_pct DESC NULLS LAST, amfi_code LIMIT 10
