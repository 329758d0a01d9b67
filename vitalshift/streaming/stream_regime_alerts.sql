SELECT * FROM online_alerts
