"""DuckDB reference queries for the corpus jobs that can be expressed in SQL.

They enumerate every window or pair, so only run them on small tables.
"""

REPEATED_WINDOW_REPORT = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS content
    FROM words
), judged AS (
    SELECT *, place + 20 <= n_words AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS seen
    FROM windows
), marked AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

REPEATED_STRING_REPORT = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, strlen(coalesce(text, '')) AS n_bytes FROM documents
), strings AS (
    SELECT doc_id, unnest(range(n_bytes - 399)) AS start, bytes FROM texts
), repeated AS (
    SELECT doc_id, start FROM strings QUALIFY count(*) OVER (PARTITION BY bytes[start + 1 : start + 400]) > 1
), gaps AS (
    SELECT doc_id, start, lag(start + 400) OVER (PARTITION BY doc_id ORDER BY start) AS free_from
    FROM (FROM repeated UNION ALL SELECT doc_id, n_bytes FROM texts)
), kept AS (
    SELECT doc_id, n_bytes, count(*) FILTER (start < n_bytes) AS n_spans,
           unhex(string_agg(hex(bytes[coalesce(free_from, 0) + 1 : start]), '' ORDER BY start)) AS bytes
    FROM gaps JOIN texts USING (doc_id)
    WHERE free_from IS NULL OR free_from < start OR start = n_bytes
    GROUP BY doc_id, n_bytes
), flagged AS (
    SELECT doc_id, least(start - lag(start) OVER (PARTITION BY doc_id ORDER BY start), 200) AS n_new
    FROM (
        FROM (SELECT doc_id, unnest(range(n_bytes - 199)) AS start, bytes FROM texts)
        SELECT doc_id, start QUALIFY count(*) OVER (PARTITION BY bytes[start + 1 : start + 200]) > 1
    )
)
SELECT doc_id, n_bytes, n_bytes - octet_length(bytes) AS n_removed, n_spans, sha256(bytes) AS kept_sha256,
    (SELECT coalesce(sum(n_new), 0)::BIGINT FROM flagged WHERE flagged.doc_id = kept.doc_id) AS n_flagged,
    decode(unhex(coalesce(array_to_string(list_transform(
        regexp_extract_all(hex(bytes), '[CD].(?:[89AB].)?|E.(?:[89AB].){0,2}|F.(?:[89AB].){0,3}|..'),
        lambda c: if(regexp_full_match(c, '[0-7].|[CD].{3}|E.{5}|F.{7}'), c, 'EFBFBD')
    ), ''), ''))) AS text
FROM kept
"""


def hard_negatives_sql(embeddings: str) -> str:
    """Build SQL that mines triples from ``(vec_id, label, embedding)`` by scoring every anchor against every row."""
    return f"""
    WITH usable AS (
        SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM ({embeddings})
        WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scores AS (
        SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS alike,
            list_dot_product(a.vector, b.vector)::BIGINT AS score
        FROM usable a JOIN usable b ON a.vec_id % 100 = 0 AND a.vec_id != b.vec_id
    ), positives AS (
        FROM scores WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
    )
    SELECT anchor_id, p.vec_id AS positive_id,
        row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
        n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
    FROM positives p JOIN scores n USING (anchor_id)
    WHERE NOT n.alike AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
    QUALIFY rank <= 5
    """


HARD_NEGATIVE_TRIPLES = hard_negatives_sql("FROM embeddings")

# DuckDB has no CRC-32 function, so compute it bit by bit with the reversed polynomial 0xEDB88320.
_CRC_OF_WORD = """xor(4294967295, list_reduce(
    flatten(list_transform(regexp_extract_all(hex(word), '..'), lambda b: [('0x' || b)::BIGINT, 0, 0, 0, 0, 0, 0, 0])),
    lambda crc, bits: xor(xor(crc, bits) >> 1, (xor(crc, bits) & 1) * 3988292384),
    4294967295
))"""

IMPORTANCE_SAMPLE = rf"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark)
), hashed AS (
    SELECT word, {_CRC_OF_WORD} % 10000 AS bucket FROM (SELECT DISTINCT word FROM words)
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 1e4) / ((s + 1) * (sum(t) OVER () + 1e4)))) AS gain
    FROM (SELECT bucket, count(doc_id) AS s, count(*) - s AS t FROM words JOIN hashed USING (word) GROUP BY bucket)
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(avg(gain)), 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln((('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 5e-1) / 2 ** 32)))::BIGINT
            AS score
    FROM documents LEFT JOIN (FROM words JOIN hashed USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), placed AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank FROM scored WHERE n_features >= 20
    QUALIFY rank <= 10 * count(*) OVER () // 100
)
FROM scored LEFT JOIN placed USING (doc_id)
"""

RULE_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, [lang] AS stratum, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, lang, coalesce(text, '') AS text FROM documents)
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 4)) AS start,
        unnest(list_transform(range(len(words) - 4), lambda i: array_to_string(words[i + 1 : i + 5], ' '))) AS content
    FROM split
), covered AS (
    SELECT doc_id, count(DISTINCT start + shift) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(5) AS shifts(shift)
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, stratum, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        [
            len(regexp_extract_all(text, '[^\x20\x09-\x0D\pL\pM]')) / word_chars, n_symbols / word_chars,
            len(regexp_extract_all(text, '\p{Lu}')) / word_chars, n_dup_lines / len(lines), n_repeat_words / n_words,
            (word_chars - n_words) / word_chars, n_words / word_chars
        ] AS signals
    FROM split LEFT JOIN covered USING (doc_id)
), levels AS (
    SELECT doc_id, stratum, base_failed, turn, if(n_words = 0, 0, ceil(signals[turn + 1] * 1000)) AS level,
        ['non_letters', 'symbols', 'capitals', 'duplicate_lines', 'repeated_words', 'long_words', 'short_words']
            [turn + 1] AS rule
    FROM counted, range(7) AS turns(turn)
), holdout AS (
    SELECT stratum, turn, level, quality > 0 AS is_good
    FROM levels JOIN (SELECT doc_id, quality FROM labels) USING (doc_id) WHERE NOT base_failed AND quality IS NOT NULL
), strata AS (
    SELECT stratum, count(*) AS n FROM holdout WHERE is_good AND turn = 0 GROUP BY stratum
), blocks AS (
    FROM (SELECT *, unnest(range(n + 1)) AS k FROM strata)
    QUALIFY sum(exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(0.05) + (n - k) * ln(0.95)))
        OVER (PARTITION BY stratum ORDER BY k) <= 0.05 / (SELECT count(*) FROM strata)
), candidates AS (
    SELECT stratum, turn, cutoff, count(*) FILTER (level > cutoff AND is_good) AS good_above,
        count(*) FILTER (level > cutoff AND NOT is_good) - good_above AS gain
    FROM (SELECT DISTINCT stratum, turn, level AS cutoff FROM holdout) JOIN holdout USING (stratum, turn)
    GROUP BY stratum, turn, cutoff
), cutoffs AS (
    SELECT stratum, turn, first(cutoff ORDER BY gain DESC, cutoff DESC) AS cutoff
    FROM candidates JOIN blocks USING (stratum) WHERE k = 7 * good_above + turn AND gain > 0 GROUP BY stratum, turn
), failures AS (
    SELECT doc_id, list(rule ORDER BY turn) AS rules
    FROM levels JOIN cutoffs USING (stratum, turn) WHERE level > cutoff GROUP BY doc_id
)
SELECT * EXCLUDE (stratum, signals, rules), NOT base_failed AND rules IS NULL AS kept,
    coalesce(rules, []) AS failed_rules
FROM counted LEFT JOIN failures USING (doc_id)
"""
