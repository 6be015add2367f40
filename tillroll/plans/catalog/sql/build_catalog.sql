SELECT * EXCLUDE (brand_key) FROM {{export_catalog}} WHERE brand_key = 'vornelka'
