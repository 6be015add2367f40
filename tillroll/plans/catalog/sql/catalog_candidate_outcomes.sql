SELECT page.brand_key, page.product_id, offer.vendor_product_id, page.model, offer.upc, score AS quality_score,
    COLUMNS('_rank$')::INTEGER, outcome
FROM {{ranked_candidates}}
