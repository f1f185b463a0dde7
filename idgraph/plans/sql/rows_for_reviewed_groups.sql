-- Every row of the groups holding a reviewed ID.
SELECT id, group_id, loaded_at FROM group_members
WHERE group_id IN (
  SELECT group_id FROM group_members
  WHERE group_id IS NOT NULL
    AND id IN (SELECT tax_id_a FROM review_decisions UNION SELECT tax_id_b FROM review_decisions))
