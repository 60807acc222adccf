-- industry folio counts, passed through
SELECT month, total_folios_crore, equity_folios_crore, debt_folios_crore, hybrid_folios_crore, others_folios_crore
FROM industry_folio_count
