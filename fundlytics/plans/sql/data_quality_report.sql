-- orphan fund codes, filled NAV weekdays and values outside the documented value sets
WITH survived AS (
    SELECT amfi_code, date FROM (
        SELECT amfi_code, date, CASE WHEN isnan(nav) THEN NULL ELSE nav END AS nav FROM nav_history
        WHERE date IS NOT NULL AND amfi_code IN (SELECT amfi_code FROM clean_fund_master)
        QUALIFY row_number() OVER (PARTITION BY amfi_code, date ORDER BY line_no) = 1
    ) WHERE nav > 0
)
SELECT 'nav_history' AS table_name, 'orphan_code' AS check_name,
       (SELECT count(*) FROM nav_history WHERE amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM clean_fund_master)) AS violations
UNION ALL SELECT 'scheme_performance', 'orphan_code',
       (SELECT count(*) FROM scheme_performance WHERE amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM clean_fund_master))
UNION ALL SELECT 'investor_transactions', 'orphan_code',
       (SELECT count(*) FROM investor_transactions WHERE amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM clean_fund_master))
UNION ALL SELECT 'portfolio_holdings', 'orphan_code',
       (SELECT count(*) FROM portfolio_holdings WHERE amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM clean_fund_master))
UNION ALL SELECT 'nav_history', 'filled_weekday',
       (SELECT count(*) FROM clean_nav_history c
        WHERE NOT EXISTS (SELECT 1 FROM survived s WHERE s.amfi_code = c.amfi_code AND s.date = c.date))
UNION ALL SELECT 'investor_transactions', 'bad_transaction_type',
       (SELECT count(*) FROM clean_investor_transactions
        WHERE transaction_type IS NULL OR transaction_type NOT IN ('SIP', 'Lumpsum', 'Redemption'))
UNION ALL SELECT 'investor_transactions', 'bad_kyc_status',
       (SELECT count(*) FROM clean_investor_transactions WHERE kyc_status IS NULL OR kyc_status NOT IN ('Verified', 'Pending'))
UNION ALL SELECT 'investor_transactions', 'bad_payment_mode',
       (SELECT count(*) FROM clean_investor_transactions
        WHERE payment_mode IS NULL OR payment_mode NOT IN ('UPI', 'Net Banking', 'Mandate', 'Cheque'))
UNION ALL SELECT 'investor_transactions', 'bad_city_tier',
       (SELECT count(*) FROM clean_investor_transactions WHERE city_tier IS NULL OR city_tier NOT IN ('T30', 'B30'))
UNION ALL SELECT 'fund_master', 'expense_out_of_range',
       (SELECT count(*) FROM clean_fund_master WHERE expense_ratio_pct < 0.1 OR expense_ratio_pct > 2.5)
