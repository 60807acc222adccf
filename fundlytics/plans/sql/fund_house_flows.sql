-- transactions, amount and distinct investors per fund house and transaction type
SELECT f.fund_house, t.transaction_type, count(*) AS transactions, sum(t.amount_inr) AS amount_inr,
       count(DISTINCT t.investor_id) AS investors
FROM clean_investor_transactions t JOIN clean_fund_master f ON f.amfi_code = t.amfi_code
GROUP BY f.fund_house, t.transaction_type
