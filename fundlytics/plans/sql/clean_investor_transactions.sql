-- cleaned transactions: trimmed title-cased type ('Sip' -> 'SIP'), positive amounts, known funds, no exact repeats
SELECT DISTINCT investor_id, transaction_date, amfi_code,
       CASE WHEN t = 'Sip' THEN 'SIP' ELSE t END AS transaction_type,
       amount_inr, state, city, city_tier, age_group, gender, annual_income_lakh, payment_mode, kyc_status
FROM (
    SELECT *,
           array_to_string(list_transform(
               string_split(lower(regexp_replace(transaction_type, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g')), ' '),
               lambda w: upper(w[1]) || w[2:]), ' ') AS t
    FROM investor_transactions
)
WHERE amount_inr > 0 AND NOT isnan(amount_inr)
  AND amfi_code IN (SELECT amfi_code FROM clean_fund_master)
