-- computed beta and alpha per fund where both exist
SELECT amfi_code, beta, alpha, category FROM fund_metrics_report WHERE alpha IS NOT NULL AND beta IS NOT NULL
