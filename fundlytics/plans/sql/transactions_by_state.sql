-- total value in crore (2 dp) and count per state as stored
SELECT state, CAST(round(CAST(sum(amount_inr) / 1e7 AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_amount_crore,
       count(*) AS num_transactions
FROM clean_investor_transactions GROUP BY state
