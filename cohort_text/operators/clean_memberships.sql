-- One row per user with exactly one distinct non-null group.
SELECT user_id, min(group_id)::INTEGER AS group_id
FROM user_groups
WHERE group_id IS NOT NULL
GROUP BY user_id
HAVING count(DISTINCT group_id) = 1
