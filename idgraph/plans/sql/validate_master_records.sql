-- Records whose tax ID is null, the placeholder or malformed.
SELECT record_id, tax_id,
       CASE WHEN tax_id IS NULL THEN 'null' WHEN tax_id = 'NOTGIVEN' THEN 'placeholder' ELSE 'format' END AS reason
FROM id_records
WHERE tax_id IS NULL OR NOT regexp_full_match(tax_id, '[A-Z]{2}[0-9]{7}[A-Z]')
