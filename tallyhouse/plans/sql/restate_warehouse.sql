WITH ${both_warehouse_runs}
SELECT table_name AS fact_name, regexp_extract(identity, '\d+')::int AS date_key,
       count(*) FILTER (f.content IS NULL) AS inserted, count(*) FILTER (f.content <> s.content) AS updated,
       count(*) FILTER (s.content IS NULL) AS deleted, count(*) FILTER (f.content = s.content) AS unchanged,
       count(s.content) AS row_count, coalesce(sum(s.items), 0) AS item_count, coalesce(sum(s.amount), 0) AS total_amount
FROM first_run f FULL JOIN second_run s USING (table_name, identity)
WHERE table_name LIKE 'fact%' AND identity IS NOT NULL
GROUP BY ALL
