WITH RECURSIVE earning AS (
    SELECT operator, coalesce(sum(raw_earnings), 0)::BIGINT AS raw_earnings
    FROM reported_events
    WHERE operator IS NOT NULL
    GROUP BY operator
),
walks(origin, visited, reached) AS (
    SELECT operator, []::VARCHAR[], operator FROM earning
    UNION ALL
    SELECT origin, visited || [reached], coalesce(standard_name, reached)
    FROM walks
    LEFT JOIN standard_names ON operator = reached
    WHERE NOT list_contains(visited, reached)
),
closed AS (
    SELECT origin, visited, visited[list_position(visited, reached):] AS loop,
        list_min(loop) AS final_operator
    FROM walks
    WHERE list_contains(visited, reached)
)
SELECT operator, final_operator, (list_position(visited, final_operator) - 1)::INTEGER AS hops,
    len(loop) > 1 AS in_cycle, raw_earnings,
    (sum(raw_earnings) OVER (PARTITION BY final_operator))::BIGINT AS group_earnings
FROM earning
JOIN closed ON origin = operator
