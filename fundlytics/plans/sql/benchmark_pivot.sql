-- date by index table of closes for the seven mapped indices
SELECT date,
       avg(close_value) FILTER (WHERE index_name = 'NIFTY50') AS nifty50,
       avg(close_value) FILTER (WHERE index_name = 'NIFTY100') AS nifty100,
       avg(close_value) FILTER (WHERE index_name = 'NIFTY500') AS nifty500,
       avg(close_value) FILTER (WHERE index_name = 'NIFTY_MIDCAP150') AS nifty_midcap150,
       avg(close_value) FILTER (WHERE index_name = 'BSE_SMALLCAP') AS bse_smallcap,
       avg(close_value) FILTER (WHERE index_name = 'CRISIL_GILT') AS crisil_gilt,
       avg(close_value) FILTER (WHERE index_name = 'CRISIL_LIQUID') AS crisil_liquid
FROM clean_benchmark_indices
WHERE index_name IN ('NIFTY50', 'NIFTY100', 'NIFTY500', 'NIFTY_MIDCAP150', 'BSE_SMALLCAP', 'CRISIL_GILT', 'CRISIL_LIQUID')
GROUP BY date
