SELECT report, DATE '2025-10-23' AS run_date, row_count
FROM (VALUES
    ('analyst_productivity', (SELECT count(*) FROM {{analyst_productivity}})),
    ('build_catalog', (SELECT count(*) FROM {{build_catalog}})),
    ('missed_match_audit', (SELECT count(*) FROM {{missed_match_audit}})),
    ('weekday_forecast', (SELECT count(*) FROM {{weekday_forecast}})),
    ('ocr_gaps', (SELECT count(*) FROM {{ocr_gaps}})),
    ('enrich_rebates', (SELECT count(*) FROM {{enrich_rebates}})),
    ('rebate_status_matrix', (SELECT count(*) FROM {{rebate_status_matrix}}))
) counts(report, row_count)
