-- The rebate rows with their status as text.
SELECT *, coalesce(MAP {
    1: 'Draft', 2: 'Pending', 3: 'Supplier Disputed', 5: 'Platform Declined', 6: 'Supplier Approved',
    7: 'Platform Approved', 8: 'Auto Approved', 9: 'Payment Pending', 10: 'Paid'
}[status_enum], status_enum::VARCHAR) AS status_label, coalesce(status_label, 'Unknown') AS rebate_status
FROM rebates
