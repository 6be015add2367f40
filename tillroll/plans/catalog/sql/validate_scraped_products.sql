SELECT product_id, product_url, CASE
    WHEN NOT EXISTS (FROM scrape_status WHERE product_url = page.product_url) THEN 'no_status'
    WHEN NOT EXISTS (FROM scrape_status WHERE product_url = page.product_url AND status = 'Success')
        THEN 'not_successful'
    WHEN trim(coalesce(model, ''), ' ') = '' THEN 'no_model'
    ELSE 'ok'
END AS verdict, model_key, sku_key, gtin_key
FROM {{keyed_scrape}} page
