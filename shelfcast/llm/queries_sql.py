"""DuckDB reference queries used to test the corpus jobs that can be expressed in SQL."""

QUALITY_LEDGER = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS gram
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE gram IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered
    FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words, len(lines) AS n_lines,
           len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM texts LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, (n_words < 50)::BIGINT
            + 2 * (2 * n_repeat_words > n_words)::INT
            + 4 * (4 * n_symbols > n_words)::INT
            + 8 * (2 * n_capitals > n_letters)::INT
            + 16 * (2 * n_letters < word_chars)::INT
            + 32 * (word_chars NOT BETWEEN 2 * n_words AND 20 * n_words)::INT
            + 64 * (10 * n_dup_lines > 3 * n_lines)::INT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits % 4 > 0 AS base_failed, failure_bits % 64 = 0 AS kept,
       n_lines, n_letters, n_capitals, failure_bits, 2 AS policy_version
FROM judged
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""
