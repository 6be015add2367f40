-- The catalog id of each product that earns rebates, once per enrolment and active term.
SELECT global_product_catalog_id
FROM (SELECT global_product_catalog_id, unnest(terms) AS term FROM rebate_products)
WHERE term.term_status = 'Active'
