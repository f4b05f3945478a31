"""DuckDB reference queries used in tests to verify the corpus job outputs that SQL can express."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

BASE_QUALITY_METRICS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{_WORD_PATTERN}') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')]
               AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1),
         range(3) steps (step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       (len(lines) - list_unique(lines))::BIGINT AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""
