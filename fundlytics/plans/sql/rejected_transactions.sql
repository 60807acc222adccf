-- transaction rows the cleaner removes: bad amount, unknown fund, or a repeat of a row already kept
WITH typed AS (
    SELECT investor_id, transaction_date, amfi_code,
           CASE WHEN t = 'Sip' THEN 'SIP' ELSE t END AS transaction_type,
           amount_inr, state, city, city_tier, age_group, gender, annual_income_lakh, payment_mode, kyc_status
    FROM (
        SELECT *,
               array_to_string(list_transform(
                   string_split(lower(regexp_replace(transaction_type, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g')), ' '),
                   lambda w: upper(w[1]) || w[2:]), ' ') AS t
        FROM investor_transactions
    )
), judged AS (
    SELECT *,
           CASE WHEN amount_inr IS NULL OR isnan(amount_inr) OR amount_inr <= 0 THEN 'bad_amount'
                WHEN amfi_code IS NULL OR amfi_code NOT IN (SELECT amfi_code FROM clean_fund_master) THEN 'unknown_fund'
           END AS early
    FROM typed
)
SELECT investor_id, transaction_date, amfi_code, transaction_type, amount_inr, state, city, city_tier, age_group,
       gender, annual_income_lakh, payment_mode, kyc_status, early AS reason
FROM judged WHERE early IS NOT NULL
UNION ALL
SELECT investor_id, transaction_date, amfi_code, transaction_type, amount_inr, state, city, city_tier, age_group,
       gender, annual_income_lakh, payment_mode, kyc_status, 'repeat'
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY investor_id, transaction_date, amfi_code, transaction_type, amount_inr, state, city, city_tier,
                     age_group, gender, annual_income_lakh, payment_mode, kyc_status) AS copy
    FROM judged WHERE early IS NULL
)
WHERE copy > 1
