-- count and percent share (1 dp) per non-null transaction type
SELECT transaction_type, count(*) AS count,
       round_even(count(*) * 100.0 / sum(count(*)) OVER () * 10, 0) / 10 + 0.0 AS share_pct
FROM clean_investor_transactions WHERE transaction_type IS NOT NULL GROUP BY transaction_type
