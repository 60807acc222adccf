-- computed metrics beside supplied ones, one row per matching pair
SELECT m.amfi_code, m.scheme_name, m.sharpe_ratio AS sharpe_computed, p.sharpe_ratio AS sharpe_given,
       m.beta AS beta_computed, p.beta AS beta_given, m.alpha AS alpha_computed, p.alpha AS alpha_given,
       m.max_drawdown_pct AS max_drawdown_computed, p.max_drawdown_pct AS max_drawdown_given,
       m.cagr_pct, p.return_3yr_pct
FROM fund_metrics_report m JOIN clean_scheme_performance p ON p.amfi_code = m.amfi_code
