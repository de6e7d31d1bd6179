WITH ${both_warehouse_runs}
SELECT table_name, count(identity) FILTER (f.content IS NULL) AS inserted,
       count(identity) FILTER (f.content <> s.content) AS updated,
       if(table_name LIKE 'fact%', count(identity) FILTER (s.content IS NULL), NULL) AS stale, count(identity) AS row_count
FROM first_run f FULL JOIN second_run s USING (table_name, identity)
GROUP BY table_name
