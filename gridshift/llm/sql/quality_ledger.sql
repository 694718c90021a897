WITH places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM $document_words
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
), repeated AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
           len(regexp_extract_all(text, '[#*$$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]+')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           [
               n_words < 10,
               100 * n_repeat_words > 20 * n_words,
               100 * n_symbols > 20 * n_words,
               100 * len(regexp_extract_all(text, '\p{Lu}')) > 40 * word_chars,
               100 * n_dup_lines > 30 * len(lines),
               word_chars NOT BETWEEN 3 * n_words AND 12 * n_words,
               100 * len(regexp_extract_all(text, '[0-9]')) > 30 * word_chars,
               len(lines) >= 5 AND n_words < 3 * len(lines)
           ] AS fails
    FROM $document_words AS doc
    LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS covered FROM repeated GROUP BY ALL) USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       fails[1] OR fails[2] AS base_failed,
       NOT list_bool_or(fails[1:4]) AND list_sum(fails[5:8]::INTEGER[]) <= 1 AS kept,
       coalesce(list_sum(list_where([1, 2, 4, 8, 16, 32, 64, 128], fails)), 0)::BIGINT AS failure_bits,
       array_to_string(list_where([
           'too_short', 'repetitive', 'symbols', 'shouting',
           'duplicate_lines', 'word_length', 'digits', 'short_lines'
       ], fails), ',') AS failed_rules,
       2 AS policy_version
FROM measured
