WITH RECURSIVE results AS (
    SELECT DISTINCT node_id, checksum FROM oltp_jobs JOIN oltp_nodes USING (node_id) WHERE checksum <> ''
), links AS (
    SELECT DISTINCT a.node_id, b.node_id AS other FROM results a JOIN results b USING (checksum) WHERE a.node_id <> b.node_id
), reach AS (
    FROM links
    UNION
    SELECT r.node_id, l.other FROM reach r JOIN links l ON l.node_id = r.other
)
SELECT r.node_id, n.node_code, min(other) AS group_node_id, count(*) AS group_size,
       count(DISTINCT o.provider_user_id) AS provider_count
FROM reach r JOIN oltp_nodes n USING (node_id) JOIN oltp_nodes o ON o.node_id = other
GROUP BY ALL
