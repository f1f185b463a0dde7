-- Changes received more than an hour after they happened.
SELECT DISTINCT change_seq, record_id, op,
       CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM record_changes WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000
