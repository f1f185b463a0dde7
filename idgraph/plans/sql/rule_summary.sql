-- Groups, rows and distinct IDs per rule prefix of the group label.
SELECT CASE WHEN strpos(group_id, '_') > 0 THEN regexp_extract(group_id, '^(.*)_[^_]*$', 1) ELSE group_id END AS rule,
       count(DISTINCT group_id) AS n_groups, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM group_members WHERE group_id IS NOT NULL GROUP BY 1
