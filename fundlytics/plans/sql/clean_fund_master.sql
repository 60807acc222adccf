-- cleaned fund master: first row per code, names trimmed of Unicode white space, ISO launch dates
SELECT amfi_code,
       regexp_replace(fund_house, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS fund_house,
       regexp_replace(scheme_name, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS scheme_name,
       category, sub_category, plan,
       CASE WHEN regexp_full_match(launch_date, '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(launch_date, '%Y-%m-%d') AS DATE) END AS launch_date,
       benchmark, expense_ratio_pct, exit_load_pct, min_sip_amount, min_lumpsum_amount,
       fund_manager, risk_category, sebi_category_code
FROM fund_master
WHERE amfi_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY line_no) = 1
