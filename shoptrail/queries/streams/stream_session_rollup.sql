FROM $session_rollup
