"""Reference SQL for the corpus jobs, in DuckDB's dialect.

Each constant states what one job of :mod:`wordloom.jobs.corpus` returns,
written independently of the Spark plan (word-level explodes where the job
uses per-line counts), over a view named ``corpus_lines``. Tests run both and
compare the rows.
"""

CURRENT_LINES = r"""
current_lines AS (
    SELECT DISTINCT c.path, c.line_offset, c.line
    FROM corpus_lines c
    JOIN (SELECT path, max(loaded_at) AS latest FROM corpus_lines GROUP BY path) v
      ON c.path = v.path AND c.loaded_at = v.latest
),
words AS (
    SELECT path, line_offset, unnest(regexp_extract_all(line, '[a-zA-Z]+')) AS word FROM current_lines
),
lower_words AS (SELECT path, line_offset, lower(word) AS word FROM words),
tokens AS (SELECT unnest(regexp_extract_all(line, '[\p{L}\p{Nd}]+')) AS word FROM current_lines),
pieces AS (SELECT unnest(string_split_regex(line, '[.!?]')) AS piece FROM current_lines),
digit_runs AS (
    SELECT path, CAST(unnest(regexp_extract_all(line, '[0-9]+')) AS DECIMAL(38,0)) AS v FROM current_lines
)
"""


def _with(body: str) -> str:
    return "WITH " + CURRENT_LINES.strip() + "\n" + body


WORD_COUNT = _with("SELECT word, count(*) AS n FROM words GROUP BY word")

# Unicode's default full lowercase mapping sends U+0130 to "i" plus U+0307;
# DuckDB's lower() uses the simple mapping, so that one letter is spelled out.
CASE_INSENSITIVE_WORD_COUNT = _with(
    "SELECT lower(replace(word, chr(304), 'i' || chr(775))) AS word, count(*) AS n FROM tokens GROUP BY 1"
)

WORD_LENGTH_COUNT = _with("SELECT CAST(length(word) AS BIGINT) AS word_length, count(*) AS n FROM tokens GROUP BY 1")

CHARACTER_COUNT = _with(
    r"""SELECT letter, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(lower(line), '\p{L}')) AS letter FROM current_lines)
    GROUP BY letter"""
)

FIRST_LETTER_COUNT = _with("SELECT substr(word, 1, 1) AS letter, count(*) AS n FROM lower_words GROUP BY 1")

LAST_LETTER_COUNT = _with("SELECT substr(word, -1, 1) AS letter, count(*) AS n FROM lower_words GROUP BY 1")

VOWEL_CONSONANT_COUNT = _with(
    r"""SELECT CASE WHEN letter IN ('a', 'e', 'i', 'o', 'u') THEN 'vowels' ELSE 'consonants' END AS kind,
           count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(lower(line), '\p{L}')) AS letter FROM current_lines)
    GROUP BY 1"""
)

REVERSE_WORD_COUNT = _with("SELECT reverse(word) AS word, count(*) AS n FROM words GROUP BY 1")

EVEN_ODD_WORD_LENGTHS = _with(
    """SELECT CASE WHEN length(word) % 2 = 0 THEN 'even length words' ELSE 'odd length words' END AS kind,
           count(*) AS n
    FROM words GROUP BY 1"""
)

BIGRAM_COUNT = _with(
    """SELECT lower(t[i] || ' ' || t[i + 1]) AS bigram, count(*) AS n
    FROM (SELECT regexp_extract_all(line, '[a-zA-Z]+') AS t FROM current_lines),
         LATERAL (SELECT unnest(range(1, len(t))) AS i)
    GROUP BY 1"""
)

PALINDROMES = _with("SELECT word, count(*) AS n FROM words WHERE lower(word) = reverse(lower(word)) GROUP BY word")

STOP_WORD_FILTER = _with(
    """SELECT word, count(*) AS n FROM lower_words
    WHERE word NOT IN ('a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'in', 'is', 'it',
                       'of', 'on', 'or', 'the', 'to', 'with')
    GROUP BY word"""
)

REPEATED_WORDS = _with("SELECT word, count(*) AS n FROM lower_words GROUP BY word HAVING count(*) > 1")

WORDS_ENDING_WITH_S = _with("SELECT word, count(*) AS n FROM lower_words WHERE suffix(word, 's') GROUP BY word")

COUNT_WORDS_BY_LENGTH = _with("SELECT CAST(length(word) AS BIGINT) AS key, count(*) AS n FROM words GROUP BY 1")

EMAIL_DOMAIN_COUNT = _with(
    r"""SELECT lower(regexp_replace(rest, '[^a-zA-Z.]', '', 'g')) AS domain, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(line, '@([^ \t\n\x0B\f\r]+)', 1)) AS rest FROM current_lines)
    GROUP BY 1"""
)

LINE_COUNT = _with("SELECT count(*) AS n FROM current_lines")

TOTAL_WORD_COUNT = _with("SELECT count(*) AS n FROM words")

DISTINCT_WORD_COUNT = _with("SELECT count(DISTINCT word) AS n FROM lower_words")

AVERAGE_WORD_LENGTH = _with("SELECT avg(length(word)) AS average FROM words")

SENTENCE_COUNT = _with(r"SELECT count(*) AS n FROM pieces WHERE regexp_matches(piece, '[^\x00-\x20]')")

AVERAGE_WORDS_PER_SENTENCE = _with(
    """SELECT avg(k) AS average
    FROM (SELECT len(regexp_extract_all(piece, '[a-zA-Z]+')) AS k FROM pieces)
    WHERE k > 0"""
)

SPACE_PUNCTUATION_COUNT = _with(
    r"""SELECT CAST(coalesce(sum(len(regexp_extract_all(line, '[^\p{L}\p{Nd}]'))), 0) AS BIGINT) AS n
    FROM current_lines"""
)

WORDS_STARTING_WITH_VOWEL = _with("SELECT count(*) AS n FROM lower_words WHERE substr(word, 1, 1) IN ('a','e','i','o','u')")

CAPITALIZED_WORD_COUNT = _with("SELECT count(*) AS n FROM words WHERE regexp_matches(word, '^[A-Z]')")

CONSONANT_ENDING_WORD_COUNT = _with(
    "SELECT count(*) AS n FROM lower_words WHERE substr(word, -1, 1) NOT IN ('a','e','i','o','u')"
)

WORDS_WITH_TWO_VOWELS = _with(
    "SELECT count(*) AS n FROM lower_words WHERE len(regexp_extract_all(word, '[aeiou]')) >= 2"
)

SUM_NUMBERS = _with("SELECT CAST(sum(v) AS DECIMAL(38,0)) AS total FROM digit_runs")

AVERAGE_NUMBER = _with("SELECT CAST(sum(v) AS DOUBLE) / count(v) AS average FROM digit_runs")

MAX_NUMBER = _with("SELECT max(v) AS maximum FROM digit_runs")

CORPUS_SUMMARY = _with(
    r"""SELECT
        (SELECT count(DISTINCT path) FROM current_lines) AS files,
        (SELECT count(*) FROM current_lines) AS lines,
        (SELECT count(*) FROM words) AS words,
        (SELECT count(DISTINCT word) FROM lower_words) AS distinct_words,
        (SELECT count(*) FROM pieces WHERE regexp_matches(piece, '[^\x00-\x20]')) AS sentences,
        (SELECT avg(length(word)) FROM words) AS average_word_length"""
)

WORDS_PER_LINE = _with(
    "SELECT path, line_offset, CAST(len(regexp_extract_all(line, '[a-zA-Z]+')) AS BIGINT) AS n FROM current_lines"
)

NUMBERS_PER_LINE = _with(
    "SELECT path, line_offset, CAST(len(regexp_extract_all(line, '[0-9]+')) AS BIGINT) AS n FROM current_lines"
)

LONGEST_WORD_PER_LINE = _with(
    """SELECT c.path, c.line_offset, coalesce(w.word, '') AS word
    FROM current_lines c
    LEFT JOIN (
        SELECT path, line_offset, arg_min(word, pos) AS word
        FROM (
            SELECT path, line_offset, word, pos, max(length(word)) OVER (PARTITION BY path, line_offset) AS m
            FROM (SELECT path, line_offset, unnest(t) AS word, unnest(range(len(t))) AS pos
                  FROM (SELECT path, line_offset, regexp_extract_all(line, '[a-zA-Z]+') AS t FROM current_lines))
        )
        WHERE length(word) = m
        GROUP BY path, line_offset
    ) w ON c.path = w.path AND c.line_offset = w.line_offset"""
)

WORD_COUNT_PER_FILE = _with(
    "SELECT regexp_extract(path, '([^/]*)$', 1) AS file, word, count(*) AS n FROM lower_words GROUP BY 1, 2"
)

TOTAL_WORDS_PER_FILE = _with("SELECT regexp_extract(path, '([^/]*)$', 1) AS file, count(*) AS n FROM words GROUP BY 1")

LINES_PER_FILE = _with(
    """SELECT regexp_extract(path, '([^/]*)$', 1) AS file, count(*) AS n
    FROM current_lines WHERE length(line) > 0 GROUP BY 1"""
)

FILE_STATISTICS = _with(
    """SELECT path,
           count(*) AS lines,
           count(*) FILTER (WHERE length(line) > 0) AS nonempty_lines,
           CAST(sum(len(regexp_extract_all(line, '[a-zA-Z]+'))) AS BIGINT) AS words,
           CAST(sum(octet_length(encode(line))) AS BIGINT) AS bytes,
           CAST(sum(len(regexp_extract_all(line, '[0-9]+'))) AS BIGINT) AS numbers
    FROM current_lines GROUP BY path"""
)

NUMBER_STATS_PER_FILE = _with(
    """SELECT regexp_extract(path, '([^/]*)$', 1) AS file, count(*) AS n,
           CAST(sum(v) AS DECIMAL(38,0)) AS total, max(v) AS maximum
    FROM digit_runs GROUP BY 1"""
)

TOP_WORDS_PER_FILE = _with(
    """SELECT file, word, n, CAST(rank AS INTEGER) AS rank FROM (
        SELECT file, word, n, row_number() OVER (PARTITION BY file ORDER BY n DESC, word) AS rank
        FROM (
            SELECT regexp_extract(path, '([^/]*)$', 1) AS file, word, count(*) AS n
            FROM lower_words
            WHERE word NOT IN ('a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'in', 'is', 'it',
                               'of', 'on', 'or', 'the', 'to', 'with')
            GROUP BY 1, 2
        )
    ) WHERE rank <= 5"""
)

INVERTED_INDEX = _with(
    """SELECT word, count(DISTINCT path) AS files, count(*) AS n, list_sort(list(DISTINCT path)) AS paths
    FROM lower_words GROUP BY word"""
)

TF_IDF_PER_FILE = _with(
    """SELECT path, word, tf, df, tf * ln(nd / df) AS tf_idf FROM (
        SELECT path, word, tf,
               count(*) OVER (PARTITION BY word) AS df,
               (SELECT count(DISTINCT path) FROM lower_words) AS nd
        FROM (SELECT path, word, count(*) AS tf FROM lower_words GROUP BY path, word)
    )"""
)

ALPHABETICAL_WORD_SORT = _with("SELECT word, count(*) AS n FROM lower_words GROUP BY word ORDER BY word")

ANAGRAM_GROUPS = _with(
    """SELECT array_to_string(list_sort(string_split(lower(word), '')), '') AS signature, word
    FROM words ORDER BY signature, word"""
)

ANAGRAM_SETS = _with(
    """SELECT signature, list_sort(list(word)) AS words, CAST(sum(n) AS BIGINT) AS n FROM (
        SELECT array_to_string(list_sort(string_split(word, '')), '') AS signature, word, count(*) AS n
        FROM lower_words GROUP BY word
    ) GROUP BY signature HAVING count(*) >= 2"""
)

MOST_FREQUENT_WORD = _with("SELECT word, count(*) AS n FROM lower_words GROUP BY word ORDER BY n DESC, word LIMIT 1")

TOP_FREQUENT_WORDS = _with("SELECT word, count(*) AS n FROM lower_words GROUP BY word ORDER BY n DESC, word LIMIT 5")

LONGEST_WORDS = _with(
    "SELECT DISTINCT word FROM tokens WHERE length(word) = (SELECT max(length(word)) FROM tokens)"
)

SHORTEST_WORDS = _with("SELECT word FROM words WHERE length(word) = (SELECT min(length(word)) FROM words)")

# Exact heavy hitters: the approximate job must return every word at or above
# the threshold, and this is the set it returns when counts are exact.
APPROX_TOP_WORDS = _with(
    """SELECT word, CAST(count(*) AS DOUBLE) AS estimate FROM lower_words GROUP BY word
    HAVING count(*) >= 0.001 * (SELECT count(*) FROM lower_words)"""
)

INVERTED_INDEX_POSTINGS = _with(
    "SELECT word, path, count(*) AS n FROM lower_words GROUP BY word, path ORDER BY word, path"
)

SENTENCE_LENGTH_HISTOGRAM = _with(
    r"""SELECT CAST(len(regexp_extract_all(piece, '[a-zA-Z]+')) AS BIGINT) AS words, count(*) AS pieces
    FROM pieces WHERE regexp_matches(piece, '[^\x00-\x20]') GROUP BY 1"""
)

UPLOAD_PROFILE = r"""
WITH rows AS (SELECT DISTINCT load_id, path, loaded_at, line_offset, line FROM corpus_lines),
totals AS (
    SELECT load_id, path, loaded_at, count(*) AS lines,
           CAST(coalesce(sum(len(regexp_extract_all(line, '[a-zA-Z]+'))), 0) AS BIGINT) AS words
    FROM rows GROUP BY 1, 2, 3
),
vocab AS (
    SELECT load_id, count(DISTINCT lower(w)) AS distinct_words
    FROM (SELECT load_id, unnest(regexp_extract_all(line, '[a-zA-Z]+')) AS w FROM rows) GROUP BY 1
)
SELECT t.load_id, t.path, t.loaded_at, t.lines, t.words, coalesce(v.distinct_words, 0) AS distinct_words
FROM totals t LEFT JOIN vocab v ON t.load_id = v.load_id"""

WORD_COLLOCATIONS = (
    "WITH pairs AS (" + BIGRAM_COUNT + """),
split AS (SELECT split_part(bigram, ' ', 1) AS a, split_part(bigram, ' ', 2) AS b, n FROM pairs),
totals AS (
    SELECT a AS first_word, b AS second_word, n, sum(n) OVER () AS total,
           sum(n) OVER (PARTITION BY a) AS lefts, sum(n) OVER (PARTITION BY b) AS rights
    FROM split
)
SELECT first_word, second_word, n, CAST(n AS DOUBLE) * total / (CAST(lefts AS DOUBLE) * rights) AS lift
FROM totals WHERE n >= 5"""
)

FILE_VERSION_CHANGES = """
WITH counts AS (
    SELECT path, loaded_at, line, count(*) AS n
    FROM (SELECT DISTINCT path, loaded_at, line_offset, line FROM corpus_lines) GROUP BY ALL
),
versions AS (
    SELECT path, loaded_at, lag(loaded_at) OVER (PARTITION BY path ORDER BY loaded_at) AS before
    FROM (SELECT DISTINCT path, loaded_at FROM corpus_lines)
),
old AS (SELECT v.path, v.loaded_at, c.line, c.n FROM versions v JOIN counts c ON c.path = v.path AND c.loaded_at = v.before),
new AS (SELECT v.path, v.loaded_at, c.line, c.n FROM versions v JOIN counts c USING (path, loaded_at) WHERE before IS NOT NULL)
SELECT path, loaded_at, line, coalesce(new.n, 0) - coalesce(old.n, 0) AS change
FROM new FULL JOIN old USING (path, loaded_at, line) WHERE coalesce(new.n, 0) <> coalesce(old.n, 0)"""

MISSPELLED_WORDS = _with(
    r""", runs AS (SELECT unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}''’]+')) AS run FROM current_lines),
    whole AS (SELECT lower(run) AS word, count(*) AS n FROM runs WHERE regexp_full_match(run, '[a-zA-Z]{4,}') GROUP BY 1)
    SELECT word, n, correction, correction_n FROM (
        SELECT a.word, a.n, b.word AS correction, b.n AS correction_n,
               row_number() OVER (PARTITION BY a.word ORDER BY b.n DESC, b.word) AS place
        FROM whole a JOIN whole b ON b.n >= 10 * a.n AND abs(length(a.word) - length(b.word)) <= 1
        WHERE damerau_levenshtein(a.word, b.word) = 1
    ) WHERE place = 1"""
)

PHRASE_SEARCH = _with(
    """SELECT phrase, path, line_offset, CAST(place AS INTEGER) AS position FROM (
        SELECT path, line_offset, regexp_extract_all(lower(line), '[a-z]+') AS w, unnest(range(1, len(w) + 1)) AS place
        FROM (SELECT path, line_offset, regexp_replace(line, '[^a-zA-Z]', ' ', 'g') AS line FROM current_lines)
    ), (SELECT unnest(['of the', 'out of', 'one of the']) AS phrase)
    WHERE array_to_string(w[place : place + len(string_split(phrase, ' ')) - 1], ' ') = phrase"""
)

RANKED_FILE_SEARCH = _with(
    """SELECT query, CAST(position AS INTEGER) AS position, path, score FROM (
        SELECT query, path, score, row_number() OVER (PARTITION BY query ORDER BY score DESC, path) AS position FROM (
            SELECT query, path, round(sum(
                ln(1 + (files - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * words / average))), 6) AS score
            FROM (SELECT path, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df FROM lower_words GROUP BY path, word)
            JOIN (SELECT path, count(*) AS words, avg(count(*)) OVER () AS average, count(*) OVER () AS files
                  FROM lower_words GROUP BY path) USING (path)
            JOIN (SELECT DISTINCT query, unnest(string_split(query, ' ')) AS word FROM (
                  SELECT unnest(['more than one', 'who would have been there', 'when will they go out']) AS query)) USING (word)
            GROUP BY query, path
        )
    ) WHERE position <= 10"""
)
