SELECT * FROM csv_sink
