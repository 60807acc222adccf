-- frequency of each value of four master columns
SELECT 'fund_house' AS column_name, fund_house AS value, count(*) AS count FROM clean_fund_master WHERE fund_house IS NOT NULL GROUP BY 2
UNION ALL SELECT 'category', category, count(*) FROM clean_fund_master WHERE category IS NOT NULL GROUP BY 2
UNION ALL SELECT 'sub_category', sub_category, count(*) FROM clean_fund_master WHERE sub_category IS NOT NULL GROUP BY 2
UNION ALL SELECT 'risk_category', risk_category, count(*) FROM clean_fund_master WHERE risk_category IS NOT NULL GROUP BY 2
