SELECT * EXCLUDE (grain, week_start) FROM $kpis_by_grain WHERE grain = 'day'
