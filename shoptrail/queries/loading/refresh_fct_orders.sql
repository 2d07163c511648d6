SELECT
    now.*,
    CASE WHEN was.order_key IS NULL THEN 'inserted' WHEN now IS DISTINCT FROM was THEN 'updated' ELSE 'unchanged' END
        AS change_kind
FROM $fct_orders_with_late AS now
LEFT JOIN $fct_orders AS was ON was.order_key = now.order_key
