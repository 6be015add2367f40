SELECT 'report' AS kind, report AS name, row_count FROM {{refresh_reports}}
UNION ALL SELECT 'input', 'review_events', count(*) FROM review_events
UNION ALL SELECT 'input', 'receipt_lines', count(*) FROM receipt_lines
UNION ALL SELECT 'input', 'user_accounts', count(*) FROM user_accounts
UNION ALL SELECT 'input', 'product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'input', 'scraped_products', count(*) FROM scraped_products
UNION ALL SELECT 'input', 'scrape_status', count(*) FROM scrape_status
UNION ALL SELECT 'input', 'vendor_products', count(*) FROM vendor_products
UNION ALL SELECT 'input', 'rebate_products', count(*) FROM rebate_products
UNION ALL SELECT 'input', 'rebate_suppliers', count(*) FROM rebate_suppliers
UNION ALL SELECT 'input', 'rebates', count(*) FROM rebates
UNION ALL SELECT 'input', 'rebate_line_links', count(*) FROM rebate_line_links
UNION ALL SELECT 'input', 'supplier_line_items', count(*) FROM supplier_line_items
