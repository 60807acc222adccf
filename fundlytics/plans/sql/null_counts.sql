-- missing values (NULL or NaN) per column of each cleaned table, where any exist
SELECT * FROM (
SELECT 'fund_master' AS table_name, 'amfi_code' AS column_name, count(*) FILTER (WHERE amfi_code IS NULL) AS null_count FROM clean_fund_master
UNION ALL SELECT 'fund_master' AS table_name, 'fund_house' AS column_name, count(*) FILTER (WHERE fund_house IS NULL) AS null_count FROM clean_fund_master
UNION ALL SELECT 'fund_master' AS table_name, 'scheme_name' AS column_name, count(*) FILTER (WHERE scheme_name IS NULL) AS null_count FROM clean_fund_master
UNION ALL SELECT 'fund_master' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_count FROM clean_fund_master
UNION ALL SELECT 'fund_master' AS table_name, 'sub_category' AS column_name, count(*) FILTER (WHERE sub_category IS NULL) AS null_count FROM clean_fund_master
UNION ALL SELECT 'fund_master' AS table_name, 'plan' AS column_name, count(*) FILTER (WHERE plan IS NULL) AS null_count FROM clean_fund_master
UNION ALL SELECT 'fund_master' AS table_name, 'launch_date' AS column_name, count(*) FILTER (WHERE launch_date IS NULL) AS null_count FROM clean_fund_master
UNION ALL SELECT 'fund_master' AS table_name, 'benchmark' AS column_name, count(*) FILTER (WHERE benchmark IS NULL) AS null_count FROM clean_fund_master
UNION ALL SELECT 'fund_master' AS table_name, 'expense_ratio_pct' AS column_name, count(*) FILTER (WHERE expense_ratio_pct IS NULL OR isnan(expense_ratio_pct)) AS null_count FROM clean_fund_master
UNION ALL SELECT 'fund_master' AS table_name, 'exit_load_pct' AS column_name, count(*) FILTER (WHERE exit_load_pct IS NULL OR isnan(exit_load_pct)) AS null_count FROM clean_fund_master
UNION ALL SELECT 'fund_master' AS table_name, 'min_sip_amount' AS column_name, count(*) FILTER (WHERE min_sip_amount IS NULL OR isnan(min_sip_amount)) AS null_count FROM clean_fund_master
UNION ALL SELECT 'fund_master' AS table_name, 'min_lumpsum_amount' AS column_name, count(*) FILTER (WHERE min_lumpsum_amount IS NULL OR isnan(min_lumpsum_amount)) AS null_count FROM clean_fund_master
UNION ALL SELECT 'fund_master' AS table_name, 'fund_manager' AS column_name, count(*) FILTER (WHERE fund_manager IS NULL) AS null_count FROM clean_fund_master
UNION ALL SELECT 'fund_master' AS table_name, 'risk_category' AS column_name, count(*) FILTER (WHERE risk_category IS NULL) AS null_count FROM clean_fund_master
UNION ALL SELECT 'fund_master' AS table_name, 'sebi_category_code' AS column_name, count(*) FILTER (WHERE sebi_category_code IS NULL) AS null_count FROM clean_fund_master
UNION ALL SELECT 'nav_history' AS table_name, 'amfi_code' AS column_name, count(*) FILTER (WHERE amfi_code IS NULL) AS null_count FROM clean_nav_history
UNION ALL SELECT 'nav_history' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_count FROM clean_nav_history
UNION ALL SELECT 'nav_history' AS table_name, 'nav' AS column_name, count(*) FILTER (WHERE nav IS NULL OR isnan(nav)) AS null_count FROM clean_nav_history
UNION ALL SELECT 'nav_history' AS table_name, 'daily_return_pct' AS column_name, count(*) FILTER (WHERE daily_return_pct IS NULL OR isnan(daily_return_pct)) AS null_count FROM clean_nav_history
UNION ALL SELECT 'aum_by_fund_house' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_count FROM clean_aum_by_fund_house
UNION ALL SELECT 'aum_by_fund_house' AS table_name, 'fund_house' AS column_name, count(*) FILTER (WHERE fund_house IS NULL) AS null_count FROM clean_aum_by_fund_house
UNION ALL SELECT 'aum_by_fund_house' AS table_name, 'aum_lakh_crore' AS column_name, count(*) FILTER (WHERE aum_lakh_crore IS NULL OR isnan(aum_lakh_crore)) AS null_count FROM clean_aum_by_fund_house
UNION ALL SELECT 'aum_by_fund_house' AS table_name, 'aum_crore' AS column_name, count(*) FILTER (WHERE aum_crore IS NULL OR isnan(aum_crore)) AS null_count FROM clean_aum_by_fund_house
UNION ALL SELECT 'aum_by_fund_house' AS table_name, 'num_schemes' AS column_name, count(*) FILTER (WHERE num_schemes IS NULL) AS null_count FROM clean_aum_by_fund_house
UNION ALL SELECT 'monthly_sip_inflows' AS table_name, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS null_count FROM clean_monthly_sip_inflows
UNION ALL SELECT 'monthly_sip_inflows' AS table_name, 'sip_inflow_crore' AS column_name, count(*) FILTER (WHERE sip_inflow_crore IS NULL OR isnan(sip_inflow_crore)) AS null_count FROM clean_monthly_sip_inflows
UNION ALL SELECT 'monthly_sip_inflows' AS table_name, 'active_sip_accounts_crore' AS column_name, count(*) FILTER (WHERE active_sip_accounts_crore IS NULL OR isnan(active_sip_accounts_crore)) AS null_count FROM clean_monthly_sip_inflows
UNION ALL SELECT 'monthly_sip_inflows' AS table_name, 'new_sip_accounts_lakh' AS column_name, count(*) FILTER (WHERE new_sip_accounts_lakh IS NULL OR isnan(new_sip_accounts_lakh)) AS null_count FROM clean_monthly_sip_inflows
UNION ALL SELECT 'monthly_sip_inflows' AS table_name, 'sip_aum_lakh_crore' AS column_name, count(*) FILTER (WHERE sip_aum_lakh_crore IS NULL OR isnan(sip_aum_lakh_crore)) AS null_count FROM clean_monthly_sip_inflows
UNION ALL SELECT 'monthly_sip_inflows' AS table_name, 'yoy_growth_pct' AS column_name, count(*) FILTER (WHERE yoy_growth_pct IS NULL OR isnan(yoy_growth_pct)) AS null_count FROM clean_monthly_sip_inflows
UNION ALL SELECT 'category_inflows' AS table_name, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS null_count FROM clean_category_inflows
UNION ALL SELECT 'category_inflows' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_count FROM clean_category_inflows
UNION ALL SELECT 'category_inflows' AS table_name, 'net_inflow_crore' AS column_name, count(*) FILTER (WHERE net_inflow_crore IS NULL OR isnan(net_inflow_crore)) AS null_count FROM clean_category_inflows
UNION ALL SELECT 'industry_folio_count' AS table_name, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS null_count FROM clean_industry_folio_count
UNION ALL SELECT 'industry_folio_count' AS table_name, 'total_folios_crore' AS column_name, count(*) FILTER (WHERE total_folios_crore IS NULL OR isnan(total_folios_crore)) AS null_count FROM clean_industry_folio_count
UNION ALL SELECT 'industry_folio_count' AS table_name, 'equity_folios_crore' AS column_name, count(*) FILTER (WHERE equity_folios_crore IS NULL OR isnan(equity_folios_crore)) AS null_count FROM clean_industry_folio_count
UNION ALL SELECT 'industry_folio_count' AS table_name, 'debt_folios_crore' AS column_name, count(*) FILTER (WHERE debt_folios_crore IS NULL OR isnan(debt_folios_crore)) AS null_count FROM clean_industry_folio_count
UNION ALL SELECT 'industry_folio_count' AS table_name, 'hybrid_folios_crore' AS column_name, count(*) FILTER (WHERE hybrid_folios_crore IS NULL OR isnan(hybrid_folios_crore)) AS null_count FROM clean_industry_folio_count
UNION ALL SELECT 'industry_folio_count' AS table_name, 'others_folios_crore' AS column_name, count(*) FILTER (WHERE others_folios_crore IS NULL OR isnan(others_folios_crore)) AS null_count FROM clean_industry_folio_count
UNION ALL SELECT 'scheme_performance' AS table_name, 'amfi_code' AS column_name, count(*) FILTER (WHERE amfi_code IS NULL) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'scheme_name' AS column_name, count(*) FILTER (WHERE scheme_name IS NULL) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'fund_house' AS column_name, count(*) FILTER (WHERE fund_house IS NULL) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'plan' AS column_name, count(*) FILTER (WHERE plan IS NULL) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'return_1yr_pct' AS column_name, count(*) FILTER (WHERE return_1yr_pct IS NULL OR isnan(return_1yr_pct)) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'return_3yr_pct' AS column_name, count(*) FILTER (WHERE return_3yr_pct IS NULL OR isnan(return_3yr_pct)) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'return_5yr_pct' AS column_name, count(*) FILTER (WHERE return_5yr_pct IS NULL OR isnan(return_5yr_pct)) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'benchmark_3yr_pct' AS column_name, count(*) FILTER (WHERE benchmark_3yr_pct IS NULL OR isnan(benchmark_3yr_pct)) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'alpha' AS column_name, count(*) FILTER (WHERE alpha IS NULL OR isnan(alpha)) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'beta' AS column_name, count(*) FILTER (WHERE beta IS NULL OR isnan(beta)) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'sharpe_ratio' AS column_name, count(*) FILTER (WHERE sharpe_ratio IS NULL OR isnan(sharpe_ratio)) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'sortino_ratio' AS column_name, count(*) FILTER (WHERE sortino_ratio IS NULL OR isnan(sortino_ratio)) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'std_dev_ann_pct' AS column_name, count(*) FILTER (WHERE std_dev_ann_pct IS NULL OR isnan(std_dev_ann_pct)) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'max_drawdown_pct' AS column_name, count(*) FILTER (WHERE max_drawdown_pct IS NULL OR isnan(max_drawdown_pct)) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'aum_crore' AS column_name, count(*) FILTER (WHERE aum_crore IS NULL OR isnan(aum_crore)) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'expense_ratio_pct' AS column_name, count(*) FILTER (WHERE expense_ratio_pct IS NULL OR isnan(expense_ratio_pct)) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'morningstar_rating' AS column_name, count(*) FILTER (WHERE morningstar_rating IS NULL) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'scheme_performance' AS table_name, 'risk_grade' AS column_name, count(*) FILTER (WHERE risk_grade IS NULL) AS null_count FROM clean_scheme_performance
UNION ALL SELECT 'investor_transactions' AS table_name, 'investor_id' AS column_name, count(*) FILTER (WHERE investor_id IS NULL) AS null_count FROM clean_investor_transactions
UNION ALL SELECT 'investor_transactions' AS table_name, 'transaction_date' AS column_name, count(*) FILTER (WHERE transaction_date IS NULL) AS null_count FROM clean_investor_transactions
UNION ALL SELECT 'investor_transactions' AS table_name, 'amfi_code' AS column_name, count(*) FILTER (WHERE amfi_code IS NULL) AS null_count FROM clean_investor_transactions
UNION ALL SELECT 'investor_transactions' AS table_name, 'transaction_type' AS column_name, count(*) FILTER (WHERE transaction_type IS NULL) AS null_count FROM clean_investor_transactions
UNION ALL SELECT 'investor_transactions' AS table_name, 'amount_inr' AS column_name, count(*) FILTER (WHERE amount_inr IS NULL OR isnan(amount_inr)) AS null_count FROM clean_investor_transactions
UNION ALL SELECT 'investor_transactions' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS null_count FROM clean_investor_transactions
UNION ALL SELECT 'investor_transactions' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_count FROM clean_investor_transactions
UNION ALL SELECT 'investor_transactions' AS table_name, 'city_tier' AS column_name, count(*) FILTER (WHERE city_tier IS NULL) AS null_count FROM clean_investor_transactions
UNION ALL SELECT 'investor_transactions' AS table_name, 'age_group' AS column_name, count(*) FILTER (WHERE age_group IS NULL) AS null_count FROM clean_investor_transactions
UNION ALL SELECT 'investor_transactions' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS null_count FROM clean_investor_transactions
UNION ALL SELECT 'investor_transactions' AS table_name, 'annual_income_lakh' AS column_name, count(*) FILTER (WHERE annual_income_lakh IS NULL OR isnan(annual_income_lakh)) AS null_count FROM clean_investor_transactions
UNION ALL SELECT 'investor_transactions' AS table_name, 'payment_mode' AS column_name, count(*) FILTER (WHERE payment_mode IS NULL) AS null_count FROM clean_investor_transactions
UNION ALL SELECT 'investor_transactions' AS table_name, 'kyc_status' AS column_name, count(*) FILTER (WHERE kyc_status IS NULL) AS null_count FROM clean_investor_transactions
UNION ALL SELECT 'portfolio_holdings' AS table_name, 'amfi_code' AS column_name, count(*) FILTER (WHERE amfi_code IS NULL) AS null_count FROM clean_portfolio_holdings
UNION ALL SELECT 'portfolio_holdings' AS table_name, 'stock_symbol' AS column_name, count(*) FILTER (WHERE stock_symbol IS NULL) AS null_count FROM clean_portfolio_holdings
UNION ALL SELECT 'portfolio_holdings' AS table_name, 'stock_name' AS column_name, count(*) FILTER (WHERE stock_name IS NULL) AS null_count FROM clean_portfolio_holdings
UNION ALL SELECT 'portfolio_holdings' AS table_name, 'sector' AS column_name, count(*) FILTER (WHERE sector IS NULL) AS null_count FROM clean_portfolio_holdings
UNION ALL SELECT 'portfolio_holdings' AS table_name, 'weight_pct' AS column_name, count(*) FILTER (WHERE weight_pct IS NULL OR isnan(weight_pct)) AS null_count FROM clean_portfolio_holdings
UNION ALL SELECT 'portfolio_holdings' AS table_name, 'market_value_cr' AS column_name, count(*) FILTER (WHERE market_value_cr IS NULL OR isnan(market_value_cr)) AS null_count FROM clean_portfolio_holdings
UNION ALL SELECT 'portfolio_holdings' AS table_name, 'current_price_inr' AS column_name, count(*) FILTER (WHERE current_price_inr IS NULL OR isnan(current_price_inr)) AS null_count FROM clean_portfolio_holdings
UNION ALL SELECT 'portfolio_holdings' AS table_name, 'portfolio_date' AS column_name, count(*) FILTER (WHERE portfolio_date IS NULL) AS null_count FROM clean_portfolio_holdings
UNION ALL SELECT 'benchmark_indices' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_count FROM clean_benchmark_indices
UNION ALL SELECT 'benchmark_indices' AS table_name, 'index_name' AS column_name, count(*) FILTER (WHERE index_name IS NULL) AS null_count FROM clean_benchmark_indices
UNION ALL SELECT 'benchmark_indices' AS table_name, 'close_value' AS column_name, count(*) FILTER (WHERE close_value IS NULL OR isnan(close_value)) AS null_count FROM clean_benchmark_indices
) WHERE null_count > 0
