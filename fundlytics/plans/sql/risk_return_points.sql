-- supplied volatility, five-year return, Sharpe and AUM where volatility and return exist
SELECT amfi_code, std_dev_ann_pct, return_5yr_pct, sharpe_ratio, aum_crore FROM clean_scheme_performance
WHERE std_dev_ann_pct IS NOT NULL AND return_5yr_pct IS NOT NULL
