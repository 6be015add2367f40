-- The newest row of each rebate.
SELECT DISTINCT ON (rebate_id) * FROM {{labelled_rebates}}
ORDER BY synced_at DESC NULLS LAST, supplier_id DESC NULLS LAST, status_enum DESC NULLS LAST,
    tenant_id DESC NULLS LAST, created_on DESC NULLS LAST, submission_date DESC NULLS LAST
