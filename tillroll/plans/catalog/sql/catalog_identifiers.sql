-- Every filled key of every catalog product, with the column that it comes from.
SELECT product_uuid, field, if(field = 'upc', 'upc', 'model') AS kind,
    regexp_replace(lower(raw), if(field = 'upc', '[^0-9]', '[^a-z0-9]'), '', 'g') AS key
FROM product_catalog
UNPIVOT (raw FOR field IN (manufacturer_part_number, manufacturer_sku, manufacturer_model_number, upc))
WHERE key <> ''
