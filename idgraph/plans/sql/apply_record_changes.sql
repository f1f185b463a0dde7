-- Master records after the change feed: latest non-null value after the last delete.
WITH c AS (SELECT DISTINCT * FROM record_changes),
st AS (
  SELECT record_id,
         max((changed_at, change_seq)) AS last_v,
         arg_max(op, (changed_at, change_seq)) AS last_op,
         max(changed_at) AS last_at,
         max((changed_at, change_seq)) FILTER (WHERE op = 'delete') AS del_v,
         arg_max(tax_id, (changed_at, change_seq)) FILTER (WHERE op <> 'delete' AND tax_id IS NOT NULL) AS tax_id,
         max((changed_at, change_seq)) FILTER (WHERE op <> 'delete' AND tax_id IS NOT NULL) AS tax_id_v,
         arg_max(full_name, (changed_at, change_seq)) FILTER (WHERE op <> 'delete' AND full_name IS NOT NULL) AS full_name,
         max((changed_at, change_seq)) FILTER (WHERE op <> 'delete' AND full_name IS NOT NULL) AS full_name_v,
         arg_max(email, (changed_at, change_seq)) FILTER (WHERE op <> 'delete' AND email IS NOT NULL) AS email,
         max((changed_at, change_seq)) FILTER (WHERE op <> 'delete' AND email IS NOT NULL) AS email_v,
         arg_max(phone, (changed_at, change_seq)) FILTER (WHERE op <> 'delete' AND phone IS NOT NULL) AS phone,
         max((changed_at, change_seq)) FILTER (WHERE op <> 'delete' AND phone IS NOT NULL) AS phone_v,
         arg_max(birth_date, (changed_at, change_seq)) FILTER (WHERE op <> 'delete' AND birth_date IS NOT NULL) AS birth_date,
         max((changed_at, change_seq)) FILTER (WHERE op <> 'delete' AND birth_date IS NOT NULL) AS birth_date_v
  FROM c GROUP BY record_id),
applied AS (
  SELECT coalesce(r.record_id, s.record_id) AS record_id,
         CASE WHEN s.tax_id_v IS NOT NULL AND (s.del_v IS NULL OR s.tax_id_v > s.del_v) THEN s.tax_id WHEN s.del_v IS NOT NULL THEN NULL ELSE r.tax_id END AS tax_id,
         CASE WHEN s.full_name_v IS NOT NULL AND (s.del_v IS NULL OR s.full_name_v > s.del_v) THEN s.full_name WHEN s.del_v IS NOT NULL THEN NULL ELSE r.full_name END AS full_name,
         CASE WHEN s.email_v IS NOT NULL AND (s.del_v IS NULL OR s.email_v > s.del_v) THEN s.email WHEN s.del_v IS NOT NULL THEN NULL ELSE r.email END AS email,
         CASE WHEN s.phone_v IS NOT NULL AND (s.del_v IS NULL OR s.phone_v > s.del_v) THEN s.phone WHEN s.del_v IS NOT NULL THEN NULL ELSE r.phone END AS phone,
         CASE WHEN s.birth_date_v IS NOT NULL AND (s.del_v IS NULL OR s.birth_date_v > s.del_v) THEN s.birth_date WHEN s.del_v IS NOT NULL THEN NULL ELSE r.birth_date END AS birth_date,
         coalesce(s.last_at, r.updated_at) AS updated_at,
         s.last_op
  FROM id_records r FULL JOIN st s USING (record_id))
SELECT record_id, tax_id, full_name, email, phone, birth_date, updated_at FROM applied WHERE last_op IS NULL OR last_op <> 'delete'
