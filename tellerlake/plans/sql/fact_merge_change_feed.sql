SELECT n.transaction_id, if(o.transaction_id IS NULL, 'INSERT', 'UPDATE') AS change_type,
    o.amount AS old_amount, o.status AS old_status, o.transaction_ts AS old_transaction_ts,
    o.source_system AS old_source_system, n.amount AS new_amount, n.status AS new_status,
    n.transaction_ts AS new_transaction_ts
FROM unified_rows n
LEFT JOIN fact_transactions o ON o.transaction_id = n.transaction_id
WHERE n.source_system = 'BATCH' AND (
    o.source_system IS DISTINCT FROM 'BATCH'
    OR row(o.account_id, o.transaction_type, o.amount, o.transaction_ts, o.channel, o.status)
    IS DISTINCT FROM
    row(n.account_id, n.transaction_type, n.amount, n.transaction_ts, n.channel, n.status)
)
