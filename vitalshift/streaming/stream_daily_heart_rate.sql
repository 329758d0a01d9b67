SELECT * FROM daily_heart_rate
