SELECT * FROM delivered_records
