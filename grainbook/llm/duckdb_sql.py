"""DuckDB reference SQL for testing the corpus queries, covering the output columns that SQL can express."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

BOILERPLATE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, line, place, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (
        SELECT *, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM documents)),
sites AS (SELECT source, count(*) AS pages FROM documents GROUP BY source),
counted AS (SELECT source, trimmed, count(DISTINCT doc_id) AS holders FROM lines GROUP BY ALL),
judged AS (
    SELECT doc_id, line, place, lines.trimmed != '' AND holders >= 3 AND holders / pages > 0.1 AS is_boilerplate
    FROM lines
    JOIN counted ON counted.source IS NOT DISTINCT FROM lines.source AND counted.trimmed = lines.trimmed
    JOIN sites ON sites.source IS NOT DISTINCT FROM lines.source)
SELECT doc_id, source,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT is_boilerplate), '') END AS text,
    count(line) AS n_lines, count(line) FILTER (WHERE is_boilerplate) AS n_dropped
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source"""

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out,
        translate(unnest({_WORDS} || [' end']), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL"""
