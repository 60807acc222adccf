-- cleaned scheme performance: known funds, text metrics parsed to finite numbers, no dedup
SELECT amfi_code, scheme_name, fund_house, category, plan,
       CASE WHEN regexp_full_match(regexp_replace(return_1yr_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(regexp_replace(return_1yr_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(return_1yr_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS return_1yr_pct,
       CASE WHEN regexp_full_match(regexp_replace(return_3yr_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(regexp_replace(return_3yr_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(return_3yr_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS return_3yr_pct,
       CASE WHEN regexp_full_match(regexp_replace(return_5yr_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(regexp_replace(return_5yr_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(return_5yr_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS return_5yr_pct,
       CASE WHEN regexp_full_match(regexp_replace(benchmark_3yr_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(regexp_replace(benchmark_3yr_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(benchmark_3yr_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS benchmark_3yr_pct,
       CASE WHEN regexp_full_match(regexp_replace(alpha, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(regexp_replace(alpha, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(alpha, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS alpha,
       CASE WHEN regexp_full_match(regexp_replace(beta, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(regexp_replace(beta, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(beta, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS beta,
       CASE WHEN regexp_full_match(regexp_replace(sharpe_ratio, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(regexp_replace(sharpe_ratio, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(sharpe_ratio, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS sharpe_ratio,
       CASE WHEN regexp_full_match(regexp_replace(sortino_ratio, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(regexp_replace(sortino_ratio, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(sortino_ratio, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS sortino_ratio,
       CASE WHEN regexp_full_match(regexp_replace(std_dev_ann_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(regexp_replace(std_dev_ann_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(std_dev_ann_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS std_dev_ann_pct,
       CASE WHEN regexp_full_match(regexp_replace(max_drawdown_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(regexp_replace(max_drawdown_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(max_drawdown_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS max_drawdown_pct,
       aum_crore,
       CASE WHEN regexp_full_match(regexp_replace(expense_ratio_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(regexp_replace(expense_ratio_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(expense_ratio_pct, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS expense_ratio_pct,
       morningstar_rating, risk_grade
FROM scheme_performance
WHERE amfi_code IN (SELECT amfi_code FROM clean_fund_master)
