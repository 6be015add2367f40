-- The distinct logged statuses as text, with the supplier of the rebate's newest row.
SELECT DISTINCT log.*, supplier_id, coalesce(MAP {
    1: 'Draft', 2: 'Pending', 3: 'Supplier Disputed', 5: 'Platform Declined', 6: 'Supplier Approved',
    7: 'Platform Approved', 8: 'Auto Approved', 9: 'Payment Pending', 10: 'Paid'
}[log.status_enum], log.status_enum::VARCHAR, 'Unknown') AS rebate_status
FROM rebate_status_history log LEFT JOIN {{current_rebates}} USING (rebate_id)
