FROM $mart_daily_performance_with_late
