-- Membership rows of reviewed IDs.
SELECT id, group_id, loaded_at FROM group_members
WHERE id IN (SELECT tax_id_a FROM review_decisions UNION SELECT tax_id_b FROM review_decisions)
