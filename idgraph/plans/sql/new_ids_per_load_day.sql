SELECT f.load_day, n_new_ids, n_rows
FROM (SELECT load_day, count(*) AS n_new_ids
      FROM (SELECT id, min(CAST(loaded_at AS DATE)) AS load_day FROM group_members WHERE id IS NOT NULL GROUP BY id)
      GROUP BY load_day) f
JOIN (SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS n_rows FROM group_members WHERE id IS NOT NULL GROUP BY 1) r
  ON f.load_day = r.load_day
