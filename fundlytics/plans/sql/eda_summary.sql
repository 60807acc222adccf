-- one-row summary of the fund universe and supplied metrics
SELECT (SELECT count(*) FROM clean_fund_master) AS total_funds,
       (SELECT count(DISTINCT fund_house) FROM clean_fund_master) AS fund_houses,
       (SELECT count(DISTINCT category) FROM clean_fund_master) AS categories,
       (SELECT count(DISTINCT sub_category) FROM clean_fund_master) AS sub_categories,
       avg(expense_ratio_pct) AS avg_expense_ratio_pct, avg(sharpe_ratio) AS avg_sharpe_ratio,
       avg(beta) AS avg_beta, avg(alpha) AS avg_alpha,
       max(return_5yr_pct) AS max_return_5yr_pct, min(return_5yr_pct) AS min_return_5yr_pct
FROM clean_scheme_performance
