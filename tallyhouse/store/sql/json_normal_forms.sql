-- Each valid parameter text of the task feed (doc) with its normal form.
-- The text is cut into tokens, every value gets a path of sibling ranks, and the pieces are joined in path order.
WITH RECURSIVE documents AS (
    SELECT doc, row_number() OVER (ORDER BY doc) AS doc_id,
           regexp_extract_all(doc, '"(?:[^"\\]|\\.)*"|[\[\]{}]|[^\s\[\]{}:,"]+') AS tokens
    FROM (SELECT DISTINCT parameters_json AS doc FROM feed_tasks)
    WHERE ${is_strict_json}
), tokens AS (
    SELECT doc_id, place, token, lag(token) OVER so_far AS previous,
           sum((token IN ('{', '['))::int - (token IN ('}', ']'))::int) OVER so_far - (token IN ('{', '['))::int AS depth
    FROM (SELECT doc_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM documents)
    WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)
), items AS (
    SELECT t.doc_id, t.place, t.token, p.place AS parent,
           json_extract_string(CASE WHEN p.token = '{' AND t.previous LIKE '"%' THEN t.previous END, '$') AS member_key
    FROM tokens t
    ASOF JOIN (FROM tokens WHERE token IN ('{', '[')) p
        ON t.doc_id = p.doc_id AND t.depth = p.depth + 1 AND t.place > p.place
    WHERE t.token NOT IN ('}', ']')
    QUALIFY p.token = '[' OR row_number() OVER (PARTITION BY t.doc_id, p.place ORDER BY t.place) % 2 = 0
), siblings AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY doc_id, parent ORDER BY strlen(member_key), member_key, place) AS turn
    FROM (FROM items QUALIFY member_key IS NULL OR place = max(place) OVER (PARTITION BY doc_id, parent, member_key))
), placed AS (
    SELECT doc_id, place, token, '' AS lead_in, [1::bigint] AS path FROM tokens WHERE place = 1
    UNION ALL
    SELECT s.doc_id, s.place, s.token,
           if(s.turn > 1, ', ', '') || coalesce(to_json(s.member_key)::varchar || ': ', ''), p.path || [s.turn]
    FROM placed p JOIN siblings s ON s.doc_id = p.doc_id AND s.parent = p.place
), numbers AS (
    SELECT token, part.sign, part.whole || part.fraction AS digits,
           length(part.whole) + coalesce(try_cast(part.exponent AS int), 0) AS point,
           repeat('0', greatest(-point, 0)) || digits || repeat('0', greatest(point - length(digits), 0)) AS padded,
           if(trim(digits, '0') = '', '', part.sign)
               || coalesce(nullif(ltrim(left(padded, greatest(point, 0)), '0'), ''), '0')
               || coalesce('.' || nullif(substr(padded, greatest(point, 0) + 1), ''), '') AS plain
    FROM (
        SELECT DISTINCT token,
               regexp_extract(token, '^(-?)(\d+)\.?(\d*)[eE]?(.*)', ['sign', 'whole', 'fraction', 'exponent']) AS part
        FROM tokens WHERE regexp_matches(token, '^-?\d')
    )
), pieces AS (
    SELECT doc_id, path,
           lead_in || coalesce(
               plain, to_json(json_extract_string(CASE WHEN token LIKE '"%' THEN token END, '$'))::varchar, token
           ) AS piece
    FROM placed LEFT JOIN numbers USING (token)
    UNION ALL
    SELECT doc_id, path || [9223372036854775807], translate(token, '{[', '}]') FROM placed WHERE token IN ('{', '[')
)
SELECT doc, string_agg(piece, '' ORDER BY path) AS canonical_json
FROM pieces JOIN documents USING (doc_id)
GROUP BY doc
