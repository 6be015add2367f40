SELECT * FROM {{enrich_rebates}}
