-- Distinct non-null groups.
SELECT DISTINCT group_id FROM group_members WHERE group_id IS NOT NULL
