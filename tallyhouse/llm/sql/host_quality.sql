WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS gram
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE gram IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY ALL
), judged AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, source
    FROM split LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT source AS host, count(*) AS n, count_if(base_failed) AS failures,
           avg(count_if(base_failed) / count(*)) OVER () AS mean, var_pop(count_if(base_failed) / count(*)) OVER () AS variance,
           avg(1 / count(*)) OVER () AS by_chance
    FROM judged GROUP BY source
), rates AS (
    SELECT host, greatest(1, 1 / greatest((variance / (mean * (1 - mean)) - by_chance) / (1 - by_chance), 1 / 1000001) - 1) AS strength,
           (failures + mean * strength) / (n + strength) AS host_rate
    FROM hosts
)
SELECT judged.* EXCLUDE (source), NOT base_failed AND host_rate <= 0.5 AS kept, host, host_rate
FROM judged JOIN rates ON source IS NOT DISTINCT FROM host
