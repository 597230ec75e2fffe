SELECT DISTINCT * EXCLUDE (received_on) FROM clean_vin
