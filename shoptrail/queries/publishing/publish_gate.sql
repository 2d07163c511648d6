SELECT
    build_name,
    row_number() OVER (PARTITION BY build_name ORDER BY status != 'FAIL', status != 'WARN', check_name)
        AS audit_position,
    check_name, severity, failure_count, status,
    bool_and(status != 'FAIL') OVER (PARTITION BY build_name) AS gate_passed
FROM (
    SELECT 'export' AS build_name, * FROM $check_results
    UNION ALL SELECT 'with_late', * FROM $check_results_with_late
)
