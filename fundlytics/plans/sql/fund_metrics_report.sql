-- per-fund CAGR, volatility, Sharpe, Sortino, alpha, beta, drawdown, VaR, CVaR (2 dp, halves to even)
WITH series AS (
    SELECT n.amfi_code, n.date, n.nav, n.daily_return_pct AS p, b.return_pct AS bp,
           n.nav / max(n.nav) OVER (PARTITION BY n.amfi_code ORDER BY n.date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd
    FROM clean_nav_history n
    JOIN fund_benchmark_map m ON m.amfi_code = n.amfi_code
    LEFT JOIN benchmark_daily_returns b ON b.index_name = m.benchmark_used AND b.date = n.date
), tail AS (
    SELECT amfi_code, quantile_cont(p, 1.0::DOUBLE - 0.95::DOUBLE) AS var_p FROM series GROUP BY amfi_code
), agg AS (
    SELECT s.amfi_code,
           count(*) AS n,
           arg_min_null(s.nav, s.date) AS first_nav,
           arg_max_null(s.nav, s.date) AS last_nav,
           avg(s.p / 100) AS mean_r,
           stddev_samp(s.p / 100) AS sd_r,
           stddev_samp(s.p) AS sd_p,
           stddev_samp(CASE WHEN s.p / 100 < 0 THEN s.p / 100 END) AS sd_loss,
           count(CASE WHEN s.p / 100 < 0 THEN 1 END) AS n_loss,
           min(s.dd) AS mdd,
           any_value(t.var_p) AS var_p,
           avg(CASE WHEN s.p <= t.var_p THEN s.p END) AS cvar_p,
           regr_slope(s.p, s.bp) AS slope,
           regr_intercept(s.p, s.bp) AS intercept,
           regr_count(s.p, s.bp) AS pairs,
           regr_sxx(s.p, s.bp) AS sxx
    FROM series s JOIN tail t ON t.amfi_code = s.amfi_code
    GROUP BY s.amfi_code
    HAVING count(*) >= 30
), metrics AS (
    SELECT amfi_code,
           CASE WHEN first_nav > 0 THEN (power(last_nav / first_nav, 252.0 / n) - 1) * 100 END AS cagr_pct,
           sd_p * sqrt(252) AS std_dev_ann_pct,
           CASE WHEN sd_r * sqrt(252) <> 0 THEN (mean_r * 252 - 0.065) / (sd_r * sqrt(252)) END AS sharpe_ratio,
           CASE WHEN n_loss >= 2 AND sd_loss * sqrt(252) <> 0
                THEN (mean_r * 252 - 0.065) / (sd_loss * sqrt(252)) END AS sortino_ratio,
           CASE WHEN pairs >= 30 AND sxx <> 0 THEN intercept * 252 END AS alpha,
           CASE WHEN pairs >= 30 AND sxx <> 0 THEN slope END AS beta,
           mdd * 100 AS max_drawdown_pct,
           var_p AS var_95_daily_pct,
           cvar_p AS cvar_95_daily_pct
    FROM agg
)
SELECT f.amfi_code, f.scheme_name, f.fund_house, f.category, f.sub_category, m.benchmark_used,
       round_even(x.cagr_pct * 100, 0) / 100 + 0.0 AS cagr_pct,
       round_even(x.std_dev_ann_pct * 100, 0) / 100 + 0.0 AS std_dev_ann_pct,
       round_even(x.sharpe_ratio * 100, 0) / 100 + 0.0 AS sharpe_ratio,
       round_even(x.sortino_ratio * 100, 0) / 100 + 0.0 AS sortino_ratio,
       round_even(x.alpha * 100, 0) / 100 + 0.0 AS alpha,
       round_even(x.beta * 100, 0) / 100 + 0.0 AS beta,
       round_even(x.max_drawdown_pct * 100, 0) / 100 + 0.0 AS max_drawdown_pct,
       round_even(x.var_95_daily_pct * 100, 0) / 100 + 0.0 AS var_95_daily_pct,
       round_even(x.cvar_95_daily_pct * 100, 0) / 100 + 0.0 AS cvar_95_daily_pct,
       f.expense_ratio_pct
FROM metrics x
JOIN clean_fund_master f ON f.amfi_code = x.amfi_code
JOIN fund_benchmark_map m ON m.amfi_code = x.amfi_code
