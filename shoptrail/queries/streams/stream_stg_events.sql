FROM $stg_events
