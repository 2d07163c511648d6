SELECT
    now.*,
    CASE
        WHEN was.session_key IS NULL THEN 'inserted'
        WHEN abs(now.session_revenue_usd - was.session_revenue_usd) <= 1e-6
            AND struct_update(now, session_revenue_usd := was.session_revenue_usd) IS NOT DISTINCT FROM was
            THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind
FROM $fct_sessions_with_late AS now
LEFT JOIN $fct_sessions AS was ON was.session_key = now.session_key
