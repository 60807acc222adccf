-- row and column count of each cleaned table
SELECT 'fund_master' AS table_name, (SELECT count(*) FROM clean_fund_master) AS rows, 15 AS columns
UNION ALL SELECT 'nav_history', (SELECT count(*) FROM clean_nav_history), 4
UNION ALL SELECT 'aum_by_fund_house', (SELECT count(*) FROM clean_aum_by_fund_house), 5
UNION ALL SELECT 'monthly_sip_inflows', (SELECT count(*) FROM clean_monthly_sip_inflows), 6
UNION ALL SELECT 'category_inflows', (SELECT count(*) FROM clean_category_inflows), 3
UNION ALL SELECT 'industry_folio_count', (SELECT count(*) FROM clean_industry_folio_count), 6
UNION ALL SELECT 'scheme_performance', (SELECT count(*) FROM clean_scheme_performance), 19
UNION ALL SELECT 'investor_transactions', (SELECT count(*) FROM clean_investor_transactions), 13
UNION ALL SELECT 'portfolio_holdings', (SELECT count(*) FROM clean_portfolio_holdings), 8
UNION ALL SELECT 'benchmark_indices', (SELECT count(*) FROM clean_benchmark_indices), 3
