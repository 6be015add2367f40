SELECT vendor_product_id, brand_name, title, upc, upc_key
FROM {{keyed_vendor_feed}} ANTI JOIN {{catalog_identifiers}} ON kind = 'upc' AND key = upc_key
