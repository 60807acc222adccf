-- five largest supplied AUM rows
SELECT amfi_code, scheme_name, fund_house, aum_crore FROM clean_scheme_performance
ORDER BY aum_crore DESC NULLS LAST, amfi_code LIMIT 5
