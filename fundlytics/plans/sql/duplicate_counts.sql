-- rows repeating an earlier identical row, per cleaned table
SELECT 'fund_master' AS table_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_fund_master)) AS duplicate_rows FROM clean_fund_master
UNION ALL SELECT 'nav_history' AS table_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_nav_history)) AS duplicate_rows FROM clean_nav_history
UNION ALL SELECT 'aum_by_fund_house' AS table_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_aum_by_fund_house)) AS duplicate_rows FROM clean_aum_by_fund_house
UNION ALL SELECT 'monthly_sip_inflows' AS table_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_monthly_sip_inflows)) AS duplicate_rows FROM clean_monthly_sip_inflows
UNION ALL SELECT 'category_inflows' AS table_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_category_inflows)) AS duplicate_rows FROM clean_category_inflows
UNION ALL SELECT 'industry_folio_count' AS table_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_industry_folio_count)) AS duplicate_rows FROM clean_industry_folio_count
UNION ALL SELECT 'scheme_performance' AS table_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_scheme_performance)) AS duplicate_rows FROM clean_scheme_performance
UNION ALL SELECT 'investor_transactions' AS table_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_investor_transactions)) AS duplicate_rows FROM clean_investor_transactions
UNION ALL SELECT 'portfolio_holdings' AS table_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_portfolio_holdings)) AS duplicate_rows FROM clean_portfolio_holdings
UNION ALL SELECT 'benchmark_indices' AS table_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_benchmark_indices)) AS duplicate_rows FROM clean_benchmark_indices
