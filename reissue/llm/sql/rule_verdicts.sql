WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), phrases AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_order AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM phrases QUALIFY count(phrase) OVER (PARTITION BY row_no, phrase) > 1), range(3) AS steps(step)
    GROUP BY row_no
), measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        len(list_distinct(words)) AS n_distinct_words,
        len(lines) AS n_lines,
        len([line FOR line IN lines IF regexp_matches(line, '[.!?"''][\x20\x09-\x0D]*$')]) AS n_ended_lines,
        length(regexp_replace(body, '[\x00-\x40\x5B-\x60\x7B-\x7F]+', '', 'g')) AS n_letters,
        length(regexp_replace(body, '[^A-Z]+', '', 'g')) AS n_capitals,
        length(regexp_replace(body, '[^0-9]+', '', 'g')) AS n_digits,
        length(regexp_replace(body, '[^!]+', '', 'g')) AS n_exclamations
    FROM texts LEFT JOIN repeats USING (row_no)
), ledger AS (
    SELECT *, [
        n_words < 50,
        100 * n_repeat_words > 50 * n_words,
        100 * n_symbols > 10 * n_words,
        100 * n_capitals > 50 * n_letters,
        100 * n_letters < 60 * word_chars,
        word_chars NOT BETWEEN 3 * n_words AND 10 * n_words,
        100 * n_dup_lines > 30 * n_lines,
        100 * n_ended_lines < 12 * n_lines,
        n_words > 100000
    ] AS fails
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    fails[1] OR fails[2] AS base_failed, NOT list_bool_or(fails[:6]) AS kept,
    n_distinct_words, n_lines, n_ended_lines, n_letters, n_capitals, n_digits, n_exclamations,
    list_sum([failed::INT << (n - 1) FOR failed, n IN fails])::BIGINT AS failure_bits,
    2 AS policy_version,
    [
        rule FOR rule, n IN ['too_short', 'repetitive', 'symbols', 'shouting', 'few_letters', 'word_length'] IF fails[n]
    ] AS failed_rules
FROM ledger
