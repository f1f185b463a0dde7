-- Distinct ID and group texts of membership rows with no null side.
SELECT id AS node FROM group_members WHERE id IS NOT NULL AND group_id IS NOT NULL
UNION
SELECT group_id FROM group_members WHERE id IS NOT NULL AND group_id IS NOT NULL
