WITH parted AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parted
),
windows AS (
    SELECT row_id, place, list(word) OVER onward AS five
    FROM placed
    WINDOW onward AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY len(five) = 5
),
repeated AS (
    SELECT row_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, five) > 1
),
covered AS (
    SELECT row_id, count(DISTINCT place + shift) AS n_covered
    FROM (SELECT row_id, place, unnest(range(5)) AS shift FROM repeated)
    GROUP BY row_id
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        coalesce(length(array_to_string(lines, '')) - length(array_to_string(list_distinct(lines), '')), 0) AS dup_chars,
        len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) AS n_stutters,
        length(regexp_replace(content, '[^\p{L}\p{M}]', '', 'g')) AS n_letters,
        len(regexp_extract_all(content, '\p{Lu}')) AS n_capitals
    FROM parted LEFT JOIN covered USING (row_id)
),
judged AS (
    SELECT
        *,
        1 * (n_words < 10)::BIGINT
        + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
        + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
        + 8 * (100 * n_dup_lines > 30 * n_lines AND 100 * dup_chars > 20 * word_chars)::BIGINT
        + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
        + 32 * (100 * n_letters < 40 * word_chars)::BIGINT
        + 64 * (100 * n_capitals > 50 * n_letters)::BIGINT
        + 128 * (100 * n_stutters > 30 * n_words)::BIGINT AS failure_bits
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits & 3 <> 0 AS base_failed,
    failure_bits = 0 AS kept,
    failure_bits,
    2 AS policy_version
FROM judged
