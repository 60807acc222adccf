-- count, mean, sample std, min, exact quartiles and max per numeric column (amfi_code excluded)
SELECT 'fund_master' AS table_name, 'expense_ratio_pct' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(expense_ratio_pct AS DOUBLE)) THEN NULL ELSE CAST(expense_ratio_pct AS DOUBLE) END AS v FROM clean_fund_master)
UNION ALL SELECT 'fund_master' AS table_name, 'exit_load_pct' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(exit_load_pct AS DOUBLE)) THEN NULL ELSE CAST(exit_load_pct AS DOUBLE) END AS v FROM clean_fund_master)
UNION ALL SELECT 'fund_master' AS table_name, 'min_sip_amount' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(min_sip_amount AS DOUBLE)) THEN NULL ELSE CAST(min_sip_amount AS DOUBLE) END AS v FROM clean_fund_master)
UNION ALL SELECT 'fund_master' AS table_name, 'min_lumpsum_amount' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(min_lumpsum_amount AS DOUBLE)) THEN NULL ELSE CAST(min_lumpsum_amount AS DOUBLE) END AS v FROM clean_fund_master)
UNION ALL SELECT 'nav_history' AS table_name, 'nav' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(nav AS DOUBLE)) THEN NULL ELSE CAST(nav AS DOUBLE) END AS v FROM clean_nav_history)
UNION ALL SELECT 'nav_history' AS table_name, 'daily_return_pct' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(daily_return_pct AS DOUBLE)) THEN NULL ELSE CAST(daily_return_pct AS DOUBLE) END AS v FROM clean_nav_history)
UNION ALL SELECT 'aum_by_fund_house' AS table_name, 'aum_lakh_crore' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(aum_lakh_crore AS DOUBLE)) THEN NULL ELSE CAST(aum_lakh_crore AS DOUBLE) END AS v FROM clean_aum_by_fund_house)
UNION ALL SELECT 'aum_by_fund_house' AS table_name, 'aum_crore' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(aum_crore AS DOUBLE)) THEN NULL ELSE CAST(aum_crore AS DOUBLE) END AS v FROM clean_aum_by_fund_house)
UNION ALL SELECT 'aum_by_fund_house' AS table_name, 'num_schemes' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(num_schemes AS DOUBLE)) THEN NULL ELSE CAST(num_schemes AS DOUBLE) END AS v FROM clean_aum_by_fund_house)
UNION ALL SELECT 'monthly_sip_inflows' AS table_name, 'sip_inflow_crore' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(sip_inflow_crore AS DOUBLE)) THEN NULL ELSE CAST(sip_inflow_crore AS DOUBLE) END AS v FROM clean_monthly_sip_inflows)
UNION ALL SELECT 'monthly_sip_inflows' AS table_name, 'active_sip_accounts_crore' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(active_sip_accounts_crore AS DOUBLE)) THEN NULL ELSE CAST(active_sip_accounts_crore AS DOUBLE) END AS v FROM clean_monthly_sip_inflows)
UNION ALL SELECT 'monthly_sip_inflows' AS table_name, 'new_sip_accounts_lakh' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(new_sip_accounts_lakh AS DOUBLE)) THEN NULL ELSE CAST(new_sip_accounts_lakh AS DOUBLE) END AS v FROM clean_monthly_sip_inflows)
UNION ALL SELECT 'monthly_sip_inflows' AS table_name, 'sip_aum_lakh_crore' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(sip_aum_lakh_crore AS DOUBLE)) THEN NULL ELSE CAST(sip_aum_lakh_crore AS DOUBLE) END AS v FROM clean_monthly_sip_inflows)
UNION ALL SELECT 'monthly_sip_inflows' AS table_name, 'yoy_growth_pct' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(yoy_growth_pct AS DOUBLE)) THEN NULL ELSE CAST(yoy_growth_pct AS DOUBLE) END AS v FROM clean_monthly_sip_inflows)
UNION ALL SELECT 'category_inflows' AS table_name, 'net_inflow_crore' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(net_inflow_crore AS DOUBLE)) THEN NULL ELSE CAST(net_inflow_crore AS DOUBLE) END AS v FROM clean_category_inflows)
UNION ALL SELECT 'industry_folio_count' AS table_name, 'total_folios_crore' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(total_folios_crore AS DOUBLE)) THEN NULL ELSE CAST(total_folios_crore AS DOUBLE) END AS v FROM clean_industry_folio_count)
UNION ALL SELECT 'industry_folio_count' AS table_name, 'equity_folios_crore' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(equity_folios_crore AS DOUBLE)) THEN NULL ELSE CAST(equity_folios_crore AS DOUBLE) END AS v FROM clean_industry_folio_count)
UNION ALL SELECT 'industry_folio_count' AS table_name, 'debt_folios_crore' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(debt_folios_crore AS DOUBLE)) THEN NULL ELSE CAST(debt_folios_crore AS DOUBLE) END AS v FROM clean_industry_folio_count)
UNION ALL SELECT 'industry_folio_count' AS table_name, 'hybrid_folios_crore' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(hybrid_folios_crore AS DOUBLE)) THEN NULL ELSE CAST(hybrid_folios_crore AS DOUBLE) END AS v FROM clean_industry_folio_count)
UNION ALL SELECT 'industry_folio_count' AS table_name, 'others_folios_crore' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(others_folios_crore AS DOUBLE)) THEN NULL ELSE CAST(others_folios_crore AS DOUBLE) END AS v FROM clean_industry_folio_count)
UNION ALL SELECT 'scheme_performance' AS table_name, 'return_1yr_pct' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(return_1yr_pct AS DOUBLE)) THEN NULL ELSE CAST(return_1yr_pct AS DOUBLE) END AS v FROM clean_scheme_performance)
UNION ALL SELECT 'scheme_performance' AS table_name, 'return_3yr_pct' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(return_3yr_pct AS DOUBLE)) THEN NULL ELSE CAST(return_3yr_pct AS DOUBLE) END AS v FROM clean_scheme_performance)
UNION ALL SELECT 'scheme_performance' AS table_name, 'return_5yr_pct' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(return_5yr_pct AS DOUBLE)) THEN NULL ELSE CAST(return_5yr_pct AS DOUBLE) END AS v FROM clean_scheme_performance)
UNION ALL SELECT 'scheme_performance' AS table_name, 'benchmark_3yr_pct' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(benchmark_3yr_pct AS DOUBLE)) THEN NULL ELSE CAST(benchmark_3yr_pct AS DOUBLE) END AS v FROM clean_scheme_performance)
UNION ALL SELECT 'scheme_performance' AS table_name, 'alpha' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(alpha AS DOUBLE)) THEN NULL ELSE CAST(alpha AS DOUBLE) END AS v FROM clean_scheme_performance)
UNION ALL SELECT 'scheme_performance' AS table_name, 'beta' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(beta AS DOUBLE)) THEN NULL ELSE CAST(beta AS DOUBLE) END AS v FROM clean_scheme_performance)
UNION ALL SELECT 'scheme_performance' AS table_name, 'sharpe_ratio' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(sharpe_ratio AS DOUBLE)) THEN NULL ELSE CAST(sharpe_ratio AS DOUBLE) END AS v FROM clean_scheme_performance)
UNION ALL SELECT 'scheme_performance' AS table_name, 'sortino_ratio' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(sortino_ratio AS DOUBLE)) THEN NULL ELSE CAST(sortino_ratio AS DOUBLE) END AS v FROM clean_scheme_performance)
UNION ALL SELECT 'scheme_performance' AS table_name, 'std_dev_ann_pct' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(std_dev_ann_pct AS DOUBLE)) THEN NULL ELSE CAST(std_dev_ann_pct AS DOUBLE) END AS v FROM clean_scheme_performance)
UNION ALL SELECT 'scheme_performance' AS table_name, 'max_drawdown_pct' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(max_drawdown_pct AS DOUBLE)) THEN NULL ELSE CAST(max_drawdown_pct AS DOUBLE) END AS v FROM clean_scheme_performance)
UNION ALL SELECT 'scheme_performance' AS table_name, 'aum_crore' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(aum_crore AS DOUBLE)) THEN NULL ELSE CAST(aum_crore AS DOUBLE) END AS v FROM clean_scheme_performance)
UNION ALL SELECT 'scheme_performance' AS table_name, 'expense_ratio_pct' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(expense_ratio_pct AS DOUBLE)) THEN NULL ELSE CAST(expense_ratio_pct AS DOUBLE) END AS v FROM clean_scheme_performance)
UNION ALL SELECT 'scheme_performance' AS table_name, 'morningstar_rating' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(morningstar_rating AS DOUBLE)) THEN NULL ELSE CAST(morningstar_rating AS DOUBLE) END AS v FROM clean_scheme_performance)
UNION ALL SELECT 'investor_transactions' AS table_name, 'amount_inr' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(amount_inr AS DOUBLE)) THEN NULL ELSE CAST(amount_inr AS DOUBLE) END AS v FROM clean_investor_transactions)
UNION ALL SELECT 'investor_transactions' AS table_name, 'annual_income_lakh' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(annual_income_lakh AS DOUBLE)) THEN NULL ELSE CAST(annual_income_lakh AS DOUBLE) END AS v FROM clean_investor_transactions)
UNION ALL SELECT 'portfolio_holdings' AS table_name, 'weight_pct' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(weight_pct AS DOUBLE)) THEN NULL ELSE CAST(weight_pct AS DOUBLE) END AS v FROM clean_portfolio_holdings)
UNION ALL SELECT 'portfolio_holdings' AS table_name, 'market_value_cr' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(market_value_cr AS DOUBLE)) THEN NULL ELSE CAST(market_value_cr AS DOUBLE) END AS v FROM clean_portfolio_holdings)
UNION ALL SELECT 'portfolio_holdings' AS table_name, 'current_price_inr' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(current_price_inr AS DOUBLE)) THEN NULL ELSE CAST(current_price_inr AS DOUBLE) END AS v FROM clean_portfolio_holdings)
UNION ALL SELECT 'benchmark_indices' AS table_name, 'close_value' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT CASE WHEN isnan(CAST(close_value AS DOUBLE)) THEN NULL ELSE CAST(close_value AS DOUBLE) END AS v FROM clean_benchmark_indices)
