-- Users listed under two or more distinct non-null groups, with the sorted group list.
SELECT user_id, list_sort(list_distinct(list(group_id)))::INTEGER[] AS group_ids
FROM user_groups
WHERE group_id IS NOT NULL
GROUP BY user_id
HAVING count(DISTINCT group_id) >= 2
