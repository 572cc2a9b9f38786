"""Brute-force DuckDB SQL reference implementations of selected corpus queries, over views named after the tables."""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

DECONTAMINATION_SQL = r"""
WITH split AS (
    SELECT is_item, id, row_number() OVER () AS row_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM (SELECT is_item, id, row_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)
), hits AS (
    SELECT doc.id, CAST(item.id AS varchar) AS item, unnest(range(doc.place, doc.place + len(item.passage))) AS place
    FROM ahead AS doc JOIN ahead AS item ON doc.word = item.word AND doc.passage[:len(item.passage)] = item.passage
    WHERE NOT doc.is_item AND item.is_item AND (item.place = 1 OR len(item.passage) = 13)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS double)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, CAST(list_dot_product(query.vector, other.vector) AS bigint) AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS int) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

# DuckDB lacks NFKC and case folding, so this is only valid when no lines differ solely in Unicode compatibility forms.
BOILERPLATE_REMOVAL_SQL = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           count(*) OVER (PARTITION BY source) AS host_documents, string_split(body, chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words, trim(regexp_replace(
        regexp_replace(lower(nfc_normalize(line)), '[0-9]+', '0', 'g'), '[\x00-\x2F\x3A-\x60\x7B-\x7F]+', ' ', 'g'
    ), ' ') AS normalised
    FROM (SELECT doc_id, source, host_documents, generate_subscripts(lines, 1) AS place, unnest(lines) AS line
          FROM texts)
), judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) AS seen,
           normalised = '' OR NOT (seen > 10 OR seen >= 3 AND 2 * seen > host_documents) AS stays
    FROM lines
), cleaned AS (
    SELECT doc_id, count(*) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0) AS n_dup_lines,
           count(*) FILTER (NOT stays) AS n_removed_lines,
           CAST(coalesce(sum(line_words) FILTER (stays), 0) AS bigint) AS n_kept_words,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS text_sha256
    FROM judged
    GROUP BY doc_id
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(8) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND n_kept_words >= 20 AND 10 * n_kept_words >= 3 * n_words AS kept,
       n_removed_lines, n_kept_words, text_sha256
FROM texts JOIN cleaned USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""

# DuckDB has no CRC-32, so it is computed bit by bit, with the reversed polynomial 0xEDB88320.
IMPORTANCE_RANKS_SQL = r"""
WITH features AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, false AS is_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark)
), spelled AS (
    SELECT word, [CAST('0x' || byte AS bigint) FOR byte IN regexp_extract_all(hex(encode(word)), '..')] AS bytes
    FROM (SELECT DISTINCT word FROM features)
), buckets AS (
    SELECT word, xor(4294967295, list_reduce(
        [4294967295] || [(bytes[n // 8 + 1] >> (n % 8)) & 1 FOR n IN range(8 * len(bytes))],
        lambda crc, digit: xor(crc >> 1, (xor(crc, digit) & 1) * CAST('0xEDB88320' AS bigint))
    )) % 10000 AS bucket
    FROM spelled
), counts AS (
    SELECT bucket, CAST(count_if(NOT is_target) AS double) AS s, CAST(count_if(is_target) AS double) AS t
    FROM features JOIN buckets USING (word)
    GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), scores AS (
    SELECT doc_id, count(gain) AS n_features, CAST(coalesce(sum(gain), 0) AS bigint) AS weight,
           (CAST('0x' || left(sha256('2024:' || doc_id), 8) AS bigint) + CAST(0.5 AS double)) / 4294967296 AS lot,
           weight + CAST(floor(-1000 * ln(-ln(lot))) AS bigint) AS score
    FROM documents LEFT JOIN (features JOIN buckets USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores
    WHERE n_features >= 20
    QUALIFY 10 * rank <= count(*) OVER ()
)
SELECT doc_id, n_features, weight, score, rank FROM scores LEFT JOIN drawn USING (doc_id)
"""
