"""DuckDB SQL equivalents of the `queries` results that can be expressed in SQL."""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
worded AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM worded GROUP BY lang),
runs AS (
    SELECT lang,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, range(1, 5) AS sizes(size)),
counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f FROM runs GROUP BY ALL HAVING f >= 30),
inside AS (
    SELECT lang, f, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS part, words FROM counts),
absorbed AS (
    SELECT counts.lang, phrase FROM counts JOIN inside ON counts.lang = inside.lang AND counts.words = part
    WHERE len(part) < len(inside.words) AND 100 * inside.f::HUGEINT >= 80 * counts.f::HUGEINT),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM counts ANTI JOIN absorbed USING (lang, phrase)),
scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.f AS a, head.f AS l, tail.f AS r,
           (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000"""

# 3988292384 is the CRC-32 polynomial in reversed (LSB-first) form.
IMPORTANCE_DRAW = r"""
WITH texts AS (SELECT doc_id, text, true AS is_raw FROM documents UNION ALL SELECT NULL, text, false FROM benchmark),
worded AS (
    SELECT doc_id, is_raw,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
starts AS (
    SELECT doc_id, is_raw, unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three FROM worded),
features AS MATERIALIZED (
    FROM (SELECT doc_id, is_raw, unnest([one, one || ' ' || two, one || ' ' || two || ' ' || three]) AS feature
          FROM starts)
    WHERE feature IS NOT NULL),
spelled AS (
    SELECT feature, [('0x' || digits)::BIGINT FOR digits IN regexp_extract_all(hex(feature), '..')] AS bytes
    FROM (SELECT DISTINCT feature FROM features)),
buckets AS (
    SELECT feature, xor(4294967295, list_reduce(
        flatten([[byte, 0, 0, 0, 0, 0, 0, 0] FOR byte IN bytes]),
        lambda crc, fed: xor(xor(crc, fed) >> 1, (xor(crc, fed) & 1) * 3988292384), 4294967295)) % 10000 AS bucket
    FROM spelled),
hashed AS MATERIALIZED (SELECT doc_id, is_raw, bucket FROM features JOIN buckets USING (feature)),
counts AS (SELECT bucket, count_if(is_raw)::DOUBLE AS s, count_if(NOT is_raw)::DOUBLE AS t FROM hashed GROUP BY bucket),
gains AS (
    SELECT bucket,
           floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM counts),
sums AS (SELECT doc_id, count(*) AS n, sum(gain) AS gained FROM hashed NATURAL JOIN gains WHERE is_raw GROUP BY doc_id),
scored AS (
    SELECT doc_id, len(words) >= 20 AS eligible, coalesce(n, 0) AS n_features, coalesce(gained, 0)::BIGINT AS weight,
           ('0x' || left(sha256('42:' || doc_id), 8))::BIGINT::DOUBLE AS h,
           weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
    FROM worded LEFT JOIN sums USING (doc_id) WHERE is_raw),
placed AS (
    SELECT *, row_number() OVER (ORDER BY eligible DESC, score DESC, doc_id) AS place,
           5 * count_if(eligible) OVER () // 100 AS n_drawn
    FROM scored)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= n_drawn THEN place END AS rank FROM placed"""

# A repeat is a contiguous run of words that all occur again at the same relative offset.
QUALITY_VERDICTS = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
places AS MATERIALIZED (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
echoes AS (
    SELECT doc_id, one.place, other.place - one.place AS distance,
           one.place - row_number() OVER (PARTITION BY doc_id, other.place - one.place ORDER BY one.place) AS run
    FROM places AS one JOIN places AS other USING (doc_id, word) WHERE one.place <> other.place),
repeated AS (
    SELECT doc_id, place, max(size) AS longest
    FROM (SELECT *, count(*) OVER (PARTITION BY doc_id, distance, run) AS size FROM echoes) GROUP BY ALL),
sums AS (
    SELECT doc_id, sum(length(word)) AS chars, count_if(longest >= 8) AS in_windows,
           sum(length(word)) FILTER (longest >= 5) AS covered, max(longest) AS most
    FROM places LEFT JOIN repeated USING (doc_id, place) GROUP BY doc_id),
judged AS (
    SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(in_windows, 0)::BIGINT AS n_repeat_words,
           coalesce(covered, 0)::BIGINT AS repeat_chars, coalesce(most, 0) AS longest_repeat,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           CASE WHEN n_words < 20 THEN 'too_short'
                WHEN base_failed THEN 'repeated_words'
                WHEN 100 * repeat_chars > 25 * word_chars THEN 'repeated_text'
                WHEN longest_repeat > 200 THEN 'long_repeat' END AS failed_rule
    FROM worded LEFT JOIN sums USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, failed_rule IS NULL AS kept,
       failed_rule, repeat_chars, longest_repeat
FROM judged"""
