SELECT rebate_status, nullif(COLUMNS('^Supplier_'), 0), list_sum([*COLUMNS('^Supplier_')])::BIGINT AS total
FROM (
    PIVOT (
        SELECT rebate_status, supplier_id FROM {{labelled_rebates}} WHERE strftime(submission_date, '%Y-%m') = '2025-09'
    )
    ON supplier_id IN (
        1 AS Supplier_A, 2 AS Supplier_B, 3 AS Supplier_C, 4 AS Supplier_D, 5 AS Supplier_E,
        6 AS Supplier_F, 7 AS Supplier_G, 8 AS Supplier_H, 9 AS Supplier_I, 10 AS Supplier_J
    )
    USING count(*)
)
