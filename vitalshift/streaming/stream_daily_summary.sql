SELECT * FROM daily_health_summary
