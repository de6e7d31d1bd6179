-- The top-level members of each stored parameter object that are not null, with values as they are written.
WITH tokens AS (
    SELECT parameters_json, place, token,
           sum((token IN ('{', '['))::int - (token IN ('}', ']'))::int)
               OVER (PARTITION BY parameters_json ORDER BY place) AS depth
    FROM (
        SELECT parameters_json, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM (
            SELECT DISTINCT parameters_json,
                   regexp_extract_all(parameters_json, '"(?:[^"\\]|\\.)*"|[\[\]{},]|[^\[\]{},"]+') AS tokens
            FROM (SELECT *, parameters_json AS doc FROM oltp_tasks)
            WHERE regexp_matches(doc, '^\s*\{') AND ${is_strict_json}
        )
    )
), written AS (
    SELECT parameters_json, turn,
           regexp_extract(string_agg(token, '' ORDER BY place), '(?s)^,?\s*("(?:[^"\\]|\\.)*")\s*:\s*(.*?)\s*$',
                          ['name', 'text']) AS member
    FROM (
        SELECT *, count(*) FILTER (token = ',' AND depth = 1) OVER so_far AS turn, lag(depth) OVER so_far AS depth_before
        FROM tokens WINDOW so_far AS (PARTITION BY parameters_json ORDER BY place)
    )
    WHERE depth > 0 AND depth_before > 0
    GROUP BY parameters_json, turn
)
SELECT parameters_json, nullif(member.name, '') ->> '$' AS tag_key,
       coalesce(if(member.text LIKE '"%', member.text, NULL) ->> '$', member.text) AS tag_value,
       regexp_matches(member.text, '^-?\d') AS is_number
FROM written
WHERE member.name <> ''
QUALIFY turn = max(turn) OVER (PARTITION BY parameters_json, tag_key) AND member.text <> 'null'
