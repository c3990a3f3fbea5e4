"""Reference SQL (DuckDB) for the word-frequency reports, used to test them."""

from millrace.plans.feeds_sql import TEXT_CTES, with_ctes

_W = with_ctes(TEXT_CTES)

WORD_COUNT_SQL = _W + "SELECT word, count FROM word_counts"

TOKENIZE_LINES_SQL = _W + """
SELECT file_name, received_at, line_no, CAST(position AS INTEGER) AS position, word FROM occurrences"""

TOP_WORDS_SQL = _W + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM word_counts ORDER BY count DESC, word LIMIT 20"""

WORD_COUNT_BY_FILE_SQL = _W + """
SELECT file_name, word, count(*) AS count FROM occurrences GROUP BY file_name, word"""

WORD_FILE_FREQUENCY_SQL = _W + """
SELECT word, count(DISTINCT file_name) AS files FROM occurrences GROUP BY word"""

TEXT_CORPUS_SUMMARY_SQL = _W + """
SELECT (SELECT count(*) FROM line_words) AS lines,
       (SELECT count(*) FROM line_words WHERE len(words) = 0) AS blank_lines,
       (SELECT count(*) FROM occurrences) AS words,
       (SELECT count(*) FROM word_counts) AS distinct_words,
       (SELECT count(*) FROM word_counts WHERE count = 1) AS singletons"""

EXPORT_WORD_COUNT_SQL = _W + """
SELECT word, word || chr(9) || CAST(count AS VARCHAR) AS line FROM word_counts"""
