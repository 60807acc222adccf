-- count, distinct count, most frequent value (ties: smallest) and its frequency per text column
SELECT 'fund_master' AS table_name, 'fund_house' AS column_name, (SELECT count(fund_house) FROM clean_fund_master) AS count, (SELECT count(DISTINCT fund_house) FROM clean_fund_master) AS "unique", (SELECT v FROM (SELECT fund_house AS v, count(*) AS f FROM clean_fund_master WHERE fund_house IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_fund_master WHERE fund_house IS NOT NULL GROUP BY fund_house)) AS freq
UNION ALL SELECT 'fund_master' AS table_name, 'scheme_name' AS column_name, (SELECT count(scheme_name) FROM clean_fund_master) AS count, (SELECT count(DISTINCT scheme_name) FROM clean_fund_master) AS "unique", (SELECT v FROM (SELECT scheme_name AS v, count(*) AS f FROM clean_fund_master WHERE scheme_name IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_fund_master WHERE scheme_name IS NOT NULL GROUP BY scheme_name)) AS freq
UNION ALL SELECT 'fund_master' AS table_name, 'category' AS column_name, (SELECT count(category) FROM clean_fund_master) AS count, (SELECT count(DISTINCT category) FROM clean_fund_master) AS "unique", (SELECT v FROM (SELECT category AS v, count(*) AS f FROM clean_fund_master WHERE category IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_fund_master WHERE category IS NOT NULL GROUP BY category)) AS freq
UNION ALL SELECT 'fund_master' AS table_name, 'sub_category' AS column_name, (SELECT count(sub_category) FROM clean_fund_master) AS count, (SELECT count(DISTINCT sub_category) FROM clean_fund_master) AS "unique", (SELECT v FROM (SELECT sub_category AS v, count(*) AS f FROM clean_fund_master WHERE sub_category IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_fund_master WHERE sub_category IS NOT NULL GROUP BY sub_category)) AS freq
UNION ALL SELECT 'fund_master' AS table_name, 'plan' AS column_name, (SELECT count(plan) FROM clean_fund_master) AS count, (SELECT count(DISTINCT plan) FROM clean_fund_master) AS "unique", (SELECT v FROM (SELECT plan AS v, count(*) AS f FROM clean_fund_master WHERE plan IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_fund_master WHERE plan IS NOT NULL GROUP BY plan)) AS freq
UNION ALL SELECT 'fund_master' AS table_name, 'benchmark' AS column_name, (SELECT count(benchmark) FROM clean_fund_master) AS count, (SELECT count(DISTINCT benchmark) FROM clean_fund_master) AS "unique", (SELECT v FROM (SELECT benchmark AS v, count(*) AS f FROM clean_fund_master WHERE benchmark IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_fund_master WHERE benchmark IS NOT NULL GROUP BY benchmark)) AS freq
UNION ALL SELECT 'fund_master' AS table_name, 'fund_manager' AS column_name, (SELECT count(fund_manager) FROM clean_fund_master) AS count, (SELECT count(DISTINCT fund_manager) FROM clean_fund_master) AS "unique", (SELECT v FROM (SELECT fund_manager AS v, count(*) AS f FROM clean_fund_master WHERE fund_manager IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_fund_master WHERE fund_manager IS NOT NULL GROUP BY fund_manager)) AS freq
UNION ALL SELECT 'fund_master' AS table_name, 'risk_category' AS column_name, (SELECT count(risk_category) FROM clean_fund_master) AS count, (SELECT count(DISTINCT risk_category) FROM clean_fund_master) AS "unique", (SELECT v FROM (SELECT risk_category AS v, count(*) AS f FROM clean_fund_master WHERE risk_category IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_fund_master WHERE risk_category IS NOT NULL GROUP BY risk_category)) AS freq
UNION ALL SELECT 'fund_master' AS table_name, 'sebi_category_code' AS column_name, (SELECT count(sebi_category_code) FROM clean_fund_master) AS count, (SELECT count(DISTINCT sebi_category_code) FROM clean_fund_master) AS "unique", (SELECT v FROM (SELECT sebi_category_code AS v, count(*) AS f FROM clean_fund_master WHERE sebi_category_code IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_fund_master WHERE sebi_category_code IS NOT NULL GROUP BY sebi_category_code)) AS freq
UNION ALL SELECT 'aum_by_fund_house' AS table_name, 'fund_house' AS column_name, (SELECT count(fund_house) FROM clean_aum_by_fund_house) AS count, (SELECT count(DISTINCT fund_house) FROM clean_aum_by_fund_house) AS "unique", (SELECT v FROM (SELECT fund_house AS v, count(*) AS f FROM clean_aum_by_fund_house WHERE fund_house IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_aum_by_fund_house WHERE fund_house IS NOT NULL GROUP BY fund_house)) AS freq
UNION ALL SELECT 'monthly_sip_inflows' AS table_name, 'month' AS column_name, (SELECT count(month) FROM clean_monthly_sip_inflows) AS count, (SELECT count(DISTINCT month) FROM clean_monthly_sip_inflows) AS "unique", (SELECT v FROM (SELECT month AS v, count(*) AS f FROM clean_monthly_sip_inflows WHERE month IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_monthly_sip_inflows WHERE month IS NOT NULL GROUP BY month)) AS freq
UNION ALL SELECT 'category_inflows' AS table_name, 'month' AS column_name, (SELECT count(month) FROM clean_category_inflows) AS count, (SELECT count(DISTINCT month) FROM clean_category_inflows) AS "unique", (SELECT v FROM (SELECT month AS v, count(*) AS f FROM clean_category_inflows WHERE month IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_category_inflows WHERE month IS NOT NULL GROUP BY month)) AS freq
UNION ALL SELECT 'category_inflows' AS table_name, 'category' AS column_name, (SELECT count(category) FROM clean_category_inflows) AS count, (SELECT count(DISTINCT category) FROM clean_category_inflows) AS "unique", (SELECT v FROM (SELECT category AS v, count(*) AS f FROM clean_category_inflows WHERE category IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_category_inflows WHERE category IS NOT NULL GROUP BY category)) AS freq
UNION ALL SELECT 'industry_folio_count' AS table_name, 'month' AS column_name, (SELECT count(month) FROM clean_industry_folio_count) AS count, (SELECT count(DISTINCT month) FROM clean_industry_folio_count) AS "unique", (SELECT v FROM (SELECT month AS v, count(*) AS f FROM clean_industry_folio_count WHERE month IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_industry_folio_count WHERE month IS NOT NULL GROUP BY month)) AS freq
UNION ALL SELECT 'scheme_performance' AS table_name, 'scheme_name' AS column_name, (SELECT count(scheme_name) FROM clean_scheme_performance) AS count, (SELECT count(DISTINCT scheme_name) FROM clean_scheme_performance) AS "unique", (SELECT v FROM (SELECT scheme_name AS v, count(*) AS f FROM clean_scheme_performance WHERE scheme_name IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_scheme_performance WHERE scheme_name IS NOT NULL GROUP BY scheme_name)) AS freq
UNION ALL SELECT 'scheme_performance' AS table_name, 'fund_house' AS column_name, (SELECT count(fund_house) FROM clean_scheme_performance) AS count, (SELECT count(DISTINCT fund_house) FROM clean_scheme_performance) AS "unique", (SELECT v FROM (SELECT fund_house AS v, count(*) AS f FROM clean_scheme_performance WHERE fund_house IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_scheme_performance WHERE fund_house IS NOT NULL GROUP BY fund_house)) AS freq
UNION ALL SELECT 'scheme_performance' AS table_name, 'category' AS column_name, (SELECT count(category) FROM clean_scheme_performance) AS count, (SELECT count(DISTINCT category) FROM clean_scheme_performance) AS "unique", (SELECT v FROM (SELECT category AS v, count(*) AS f FROM clean_scheme_performance WHERE category IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_scheme_performance WHERE category IS NOT NULL GROUP BY category)) AS freq
UNION ALL SELECT 'scheme_performance' AS table_name, 'plan' AS column_name, (SELECT count(plan) FROM clean_scheme_performance) AS count, (SELECT count(DISTINCT plan) FROM clean_scheme_performance) AS "unique", (SELECT v FROM (SELECT plan AS v, count(*) AS f FROM clean_scheme_performance WHERE plan IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_scheme_performance WHERE plan IS NOT NULL GROUP BY plan)) AS freq
UNION ALL SELECT 'scheme_performance' AS table_name, 'risk_grade' AS column_name, (SELECT count(risk_grade) FROM clean_scheme_performance) AS count, (SELECT count(DISTINCT risk_grade) FROM clean_scheme_performance) AS "unique", (SELECT v FROM (SELECT risk_grade AS v, count(*) AS f FROM clean_scheme_performance WHERE risk_grade IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_scheme_performance WHERE risk_grade IS NOT NULL GROUP BY risk_grade)) AS freq
UNION ALL SELECT 'investor_transactions' AS table_name, 'investor_id' AS column_name, (SELECT count(investor_id) FROM clean_investor_transactions) AS count, (SELECT count(DISTINCT investor_id) FROM clean_investor_transactions) AS "unique", (SELECT v FROM (SELECT investor_id AS v, count(*) AS f FROM clean_investor_transactions WHERE investor_id IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_investor_transactions WHERE investor_id IS NOT NULL GROUP BY investor_id)) AS freq
UNION ALL SELECT 'investor_transactions' AS table_name, 'transaction_type' AS column_name, (SELECT count(transaction_type) FROM clean_investor_transactions) AS count, (SELECT count(DISTINCT transaction_type) FROM clean_investor_transactions) AS "unique", (SELECT v FROM (SELECT transaction_type AS v, count(*) AS f FROM clean_investor_transactions WHERE transaction_type IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_investor_transactions WHERE transaction_type IS NOT NULL GROUP BY transaction_type)) AS freq
UNION ALL SELECT 'investor_transactions' AS table_name, 'state' AS column_name, (SELECT count(state) FROM clean_investor_transactions) AS count, (SELECT count(DISTINCT state) FROM clean_investor_transactions) AS "unique", (SELECT v FROM (SELECT state AS v, count(*) AS f FROM clean_investor_transactions WHERE state IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_investor_transactions WHERE state IS NOT NULL GROUP BY state)) AS freq
UNION ALL SELECT 'investor_transactions' AS table_name, 'city' AS column_name, (SELECT count(city) FROM clean_investor_transactions) AS count, (SELECT count(DISTINCT city) FROM clean_investor_transactions) AS "unique", (SELECT v FROM (SELECT city AS v, count(*) AS f FROM clean_investor_transactions WHERE city IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_investor_transactions WHERE city IS NOT NULL GROUP BY city)) AS freq
UNION ALL SELECT 'investor_transactions' AS table_name, 'city_tier' AS column_name, (SELECT count(city_tier) FROM clean_investor_transactions) AS count, (SELECT count(DISTINCT city_tier) FROM clean_investor_transactions) AS "unique", (SELECT v FROM (SELECT city_tier AS v, count(*) AS f FROM clean_investor_transactions WHERE city_tier IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_investor_transactions WHERE city_tier IS NOT NULL GROUP BY city_tier)) AS freq
UNION ALL SELECT 'investor_transactions' AS table_name, 'age_group' AS column_name, (SELECT count(age_group) FROM clean_investor_transactions) AS count, (SELECT count(DISTINCT age_group) FROM clean_investor_transactions) AS "unique", (SELECT v FROM (SELECT age_group AS v, count(*) AS f FROM clean_investor_transactions WHERE age_group IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_investor_transactions WHERE age_group IS NOT NULL GROUP BY age_group)) AS freq
UNION ALL SELECT 'investor_transactions' AS table_name, 'gender' AS column_name, (SELECT count(gender) FROM clean_investor_transactions) AS count, (SELECT count(DISTINCT gender) FROM clean_investor_transactions) AS "unique", (SELECT v FROM (SELECT gender AS v, count(*) AS f FROM clean_investor_transactions WHERE gender IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_investor_transactions WHERE gender IS NOT NULL GROUP BY gender)) AS freq
UNION ALL SELECT 'investor_transactions' AS table_name, 'payment_mode' AS column_name, (SELECT count(payment_mode) FROM clean_investor_transactions) AS count, (SELECT count(DISTINCT payment_mode) FROM clean_investor_transactions) AS "unique", (SELECT v FROM (SELECT payment_mode AS v, count(*) AS f FROM clean_investor_transactions WHERE payment_mode IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_investor_transactions WHERE payment_mode IS NOT NULL GROUP BY payment_mode)) AS freq
UNION ALL SELECT 'investor_transactions' AS table_name, 'kyc_status' AS column_name, (SELECT count(kyc_status) FROM clean_investor_transactions) AS count, (SELECT count(DISTINCT kyc_status) FROM clean_investor_transactions) AS "unique", (SELECT v FROM (SELECT kyc_status AS v, count(*) AS f FROM clean_investor_transactions WHERE kyc_status IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_investor_transactions WHERE kyc_status IS NOT NULL GROUP BY kyc_status)) AS freq
UNION ALL SELECT 'portfolio_holdings' AS table_name, 'stock_symbol' AS column_name, (SELECT count(stock_symbol) FROM clean_portfolio_holdings) AS count, (SELECT count(DISTINCT stock_symbol) FROM clean_portfolio_holdings) AS "unique", (SELECT v FROM (SELECT stock_symbol AS v, count(*) AS f FROM clean_portfolio_holdings WHERE stock_symbol IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_portfolio_holdings WHERE stock_symbol IS NOT NULL GROUP BY stock_symbol)) AS freq
UNION ALL SELECT 'portfolio_holdings' AS table_name, 'stock_name' AS column_name, (SELECT count(stock_name) FROM clean_portfolio_holdings) AS count, (SELECT count(DISTINCT stock_name) FROM clean_portfolio_holdings) AS "unique", (SELECT v FROM (SELECT stock_name AS v, count(*) AS f FROM clean_portfolio_holdings WHERE stock_name IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_portfolio_holdings WHERE stock_name IS NOT NULL GROUP BY stock_name)) AS freq
UNION ALL SELECT 'portfolio_holdings' AS table_name, 'sector' AS column_name, (SELECT count(sector) FROM clean_portfolio_holdings) AS count, (SELECT count(DISTINCT sector) FROM clean_portfolio_holdings) AS "unique", (SELECT v FROM (SELECT sector AS v, count(*) AS f FROM clean_portfolio_holdings WHERE sector IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_portfolio_holdings WHERE sector IS NOT NULL GROUP BY sector)) AS freq
UNION ALL SELECT 'benchmark_indices' AS table_name, 'index_name' AS column_name, (SELECT count(index_name) FROM clean_benchmark_indices) AS count, (SELECT count(DISTINCT index_name) FROM clean_benchmark_indices) AS "unique", (SELECT v FROM (SELECT index_name AS v, count(*) AS f FROM clean_benchmark_indices WHERE index_name IS NOT NULL GROUP BY 1) ORDER BY f DESC, v COLLATE "binary" LIMIT 1) AS top, (SELECT max(f) FROM (SELECT count(*) AS f FROM clean_benchmark_indices WHERE index_name IS NOT NULL GROUP BY index_name)) AS freq
