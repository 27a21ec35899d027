"""DuckDB reference queries for the parts of the corpus jobs that SQL can express exactly."""

HIGHEST_INNER_PRODUCTS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 100 = 0) q
        JOIN vectors c ON c.vec_id <> q.vec_id
    )
    SELECT
        query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
        vec_id,
        score
    FROM scored
    QUALIFY rank <= 10
"""

LICENSE_PHRASES = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
        FROM documents
    ),
    runs AS (
        SELECT doc_id, place - 1 AS place, string_agg(word || ' ', '') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
        ) AS run
        FROM (SELECT doc_id, unnest(words) word, generate_subscripts(words, 1) place FROM split)
    ),
    phrases (phrase, label) AS (
        VALUES
            ('under the mit license ', 'mit'),
            ('apache license version 2 ', 'apache-2'),
            ('cc by nc ', 'cc-by-nc')
    ),
    places AS (SELECT doc_id, place, label FROM runs JOIN phrases ON starts_with(run, phrase))
    SELECT
        doc_id,
        len(words) AS n_words,
        count(place) AS n_base,
        min(place) AS first_word,
        max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN places USING (doc_id)
    GROUP BY ALL
"""

SURFACE_COUNTS = r"""
    WITH split AS (
        SELECT
            doc_id,
            coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            list_filter(
                string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
            ) AS lines
        FROM documents
    ),
    windows AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS run
        FROM (SELECT doc_id, unnest(words) word, generate_subscripts(words, 1) place FROM split)
    ),
    repeated AS (
        SELECT doc_id, place FROM windows WHERE len(run) = 5
        QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
    ),
    covered AS (
        SELECT doc_id, count(DISTINCT word_no) AS n
        FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word_no FROM repeated)
        GROUP BY doc_id
    )
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)
"""

JACCARD_LINKS = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS shingle
        FROM (SELECT doc_id, unnest(words) word, generate_subscripts(words, 1) place FROM split)
        QUALIFY len(shingle) = 5 OR place = 1
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id
        FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    )
    SELECT documents.doc_id, count(links.doc_id) AS n_links
    FROM documents LEFT JOIN links ON links.doc_id = documents.doc_id
    GROUP BY ALL
"""
