SELECT
    session_key, session_number,
    if(session_number >= 1, if(session_number = 1, 'New', 'Returning'), 'Unknown') || ' Session' AS user_type
FROM $session_rollup
