-- key values repeated in the raw feeds that cleaning deduplicates by first row
SELECT 'fund_master' AS table_name, CAST(amfi_code AS VARCHAR) AS key_text, count(*) AS copies
FROM fund_master WHERE amfi_code IS NOT NULL GROUP BY amfi_code HAVING count(*) > 1
UNION ALL
SELECT 'nav_history', CAST(amfi_code AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d'), count(*)
FROM nav_history WHERE amfi_code IS NOT NULL AND date IS NOT NULL GROUP BY amfi_code, date HAVING count(*) > 1
UNION ALL
SELECT 'benchmark_indices', index_name || '|' || strftime(date, '%Y-%m-%d'), count(*)
FROM benchmark_indices WHERE index_name IS NOT NULL AND date IS NOT NULL GROUP BY index_name, date HAVING count(*) > 1
UNION ALL
SELECT 'aum_by_fund_house', strftime(date, '%Y-%m-%d') || '|' || h, count(*)
FROM (SELECT date, regexp_replace(fund_house, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS h FROM aum_by_fund_house)
WHERE date IS NOT NULL AND h IS NOT NULL GROUP BY date, h HAVING count(*) > 1
