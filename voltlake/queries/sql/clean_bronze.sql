SELECT * FROM raw_registrations WHERE raw_data[9] <> '' AND raw_data[15] <> ''
