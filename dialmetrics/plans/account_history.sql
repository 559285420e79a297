-- Versions of agent accounts with their validity, from the change log.
WITH moments AS (
    SELECT call_center, "user" AS agent_id, changed_at, action IS NOT DISTINCT FROM 'DELETE' AS deleted,
           full_name, user_group, active
    FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY call_center, "user", changed_at ORDER BY change_id DESC) = 1
), marked AS (
    SELECT *, row_number() OVER w AS n, lead(changed_at) OVER w AS next_at,
           lag(deleted) OVER w IS DISTINCT FROM false
           OR lag(full_name) OVER w IS DISTINCT FROM full_name
           OR lag(user_group) OVER w IS DISTINCT FROM user_group
           OR lag(active) OVER w IS DISTINCT FROM active AS starts
    FROM moments WINDOW w AS (PARTITION BY call_center, agent_id ORDER BY changed_at)
), numbered AS (
    SELECT *, sum(CASE WHEN starts OR deleted THEN 1 ELSE 0 END) OVER (
        PARTITION BY call_center, agent_id ORDER BY changed_at) AS version
    FROM marked
)
SELECT call_center, agent_id, min(changed_at) AS valid_from, arg_max(struct_pack(t := next_at), changed_at).t AS valid_to,
       any_value(full_name) AS full_name, any_value(user_group) AS user_group, any_value(active) AS active
FROM numbered WHERE NOT deleted GROUP BY call_center, agent_id, version
