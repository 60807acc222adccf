-- count and value in crore (2 dp) per transaction type
SELECT transaction_type, count(*) AS num_transactions,
       CAST(round(CAST(sum(amount_inr) / 1e7 AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_amount_crore
FROM clean_investor_transactions GROUP BY transaction_type
