-- Groups with more than 100 distinct IDs.
SELECT group_id, count(DISTINCT id) AS n_ids, count(*) AS n_rows
FROM group_members WHERE group_id IS NOT NULL GROUP BY group_id HAVING count(DISTINCT id) > 100
