"""DuckDB SQL equivalents of the deduplication reports, run against a ``documents`` view."""

EXACT_DUPLICATE_GROUPS = r"""
    WITH bare AS (
        SELECT doc_id, length(coalesce(text, '')) AS n_chars,
            sha256(regexp_replace(coalesce(text, ''), '[ \x09-\x0D]+', '', 'g')) AS text_sha256
        FROM documents
    )
    SELECT doc_id,
        first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY text_sha256) AS group_size,
        doc_id = keep_id AS kept,
        text_sha256
    FROM bare
"""

REPEATED_PASSAGES = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \x09-\x0D]+') AS words
        FROM documents
    ),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS whole
        FROM placed
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
        )
    ),
    repeats AS (
        SELECT doc_id, place, word,
            whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS again
        FROM windows
    ),
    judged AS (
        SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
        FROM repeats
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id
"""
