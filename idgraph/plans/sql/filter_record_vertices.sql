-- Records from the kiosk source system.
SELECT record_id, tax_id, source_system FROM id_records WHERE source_system = 'kiosk'
