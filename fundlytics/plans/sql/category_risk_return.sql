-- mean computed metrics per (category, sub-category)
SELECT category, sub_category, count(*) AS funds, avg(cagr_pct) AS avg_cagr_pct, avg(sharpe_ratio) AS avg_sharpe_ratio,
       avg(std_dev_ann_pct) AS avg_std_dev_ann_pct, avg(max_drawdown_pct) AS avg_max_drawdown_pct,
       avg(expense_ratio_pct) AS avg_expense_ratio_pct
FROM fund_metrics_report GROUP BY category, sub_category
