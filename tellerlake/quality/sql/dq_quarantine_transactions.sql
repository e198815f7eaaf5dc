SELECT transaction_id, account_id, amount,
    array_to_string(list_sort(list(DISTINCT column_name || ':' || rule_type)), ',') AS failed_rules,
    bool_or(severity = 'ERROR') AS quarantined
FROM rule_checks
JOIN latest_transactions ON transaction_id = id
WHERE source_table = 'transactions' AND rule_type <> 'UNIQUE' AND broken
GROUP BY transaction_id, account_id, amount
