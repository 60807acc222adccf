-- total weight per non-null sector
SELECT sector, sum(weight_pct) AS total_weight_pct FROM clean_portfolio_holdings
WHERE sector IS NOT NULL GROUP BY sector
