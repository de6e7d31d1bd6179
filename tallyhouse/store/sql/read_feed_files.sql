WITH cells AS (
    SELECT 'feed_users' AS feed, *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::varchar] FROM feed_users) ON * INTO NAME field VALUE cell)
    UNION ALL SELECT 'feed_nodes', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::varchar] FROM feed_nodes) ON * INTO NAME field VALUE cell)
    UNION ALL SELECT 'feed_tasks', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::varchar] FROM feed_tasks) ON * INTO NAME field VALUE cell)
    UNION ALL SELECT 'feed_jobs', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::varchar] FROM feed_jobs) ON * INTO NAME field VALUE cell)
    UNION ALL SELECT 'feed_operations', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::varchar] FROM feed_operations) ON * INTO NAME field VALUE cell)
)
SELECT feed, field AS column_name, count(*) AS row_count, count(*) - count(cell[2]) AS null_count,
       count(DISTINCT cell[2]) AS distinct_count,
       if(cell[1] = 'VARCHAR', count(*) FILTER (cell[2] = ''), NULL) AS empty_count,
       if(cell[1] = 'VARCHAR', coalesce(sum(length(cell[2])), 0), NULL)::bigint AS total_chars
FROM cells
GROUP BY feed, field, cell[1]
