"""Jobs over the current content of the ``corpus_lines`` upload table.

Each function takes a session and the folder holding the tables, reads
``corpus_lines``, reduces it to the current lines (each path's latest upload,
an exactly repeated row once) and runs one operator. The result is a lazy
DataFrame; nothing is collected.

Jobs that need only per-line numbers compute them before repeated rows are
removed, so that shuffle carries those numbers instead of text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import frequency, keywords, logs, perfile, ranking, rearranged, spelling, stats, topics
from wordloom.operators.stats import LineStatistic, measure
from wordloom.session import fresh_folder
from wordloom.sources.current import VERSION_KEY, current_lines, current_rows
from wordloom.sources.tables import CORPUS_LINES, read_table
from wordloom.tables.search_index import find_phrases, rank_files, write_search_index

PHRASES = ("of the", "out of", "one of the")
FILE_QUERIES = ("more than one", "who would have been there", "when will they go out")


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw upload rows of ``corpus_lines``."""
    return read_table(spark, tables_dir, CORPUS_LINES)


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ``(path, line_offset, line)`` rows of ``corpus_lines``."""
    return current_lines(corpus(spark, tables_dir))


def measured(spark: SparkSession, tables_dir: str, names: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-line measures of the current rows, computed before repeats are removed."""
    kept = tuple(dict.fromkeys(VERSION_KEY + keep))
    raw = corpus(spark, tables_dir).select(*dict.fromkeys((*kept, "line")))
    return current_rows(raw, lambda rows: measure(rows, names, keep=kept))


def _stat(spark: SparkSession, tables_dir: str, stat: LineStatistic, keep: tuple[str, ...] = ()) -> DataFrame:
    return stat.finish(measured(spark, tables_dir, stat.measures, keep))


# Word frequencies.
def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each ASCII word, case kept: ``(word, n)``."""
    return frequency.word_count(lines(spark, tables_dir))


def case_insensitive_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each lowercased Unicode letter-and-digit token."""
    return frequency.case_insensitive_word_count(lines(spark, tables_dir))


def word_length_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of Unicode token lengths in code points: ``(word_length, n)``."""
    return frequency.word_length_count(lines(spark, tables_dir))


def character_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each Unicode letter of the lowercased lines: ``(letter, n)``."""
    return frequency.character_count(lines(spark, tables_dir))


def first_letter_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII words per lowercased first letter: ``(letter, n)``."""
    return frequency.first_letter_count(lines(spark, tables_dir))


def last_letter_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII words per lowercased last letter: ``(letter, n)``."""
    return frequency.last_letter_count(lines(spark, tables_dir))


def reverse_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each ASCII word spelled backwards, case kept."""
    return frequency.reverse_word_count(lines(spark, tables_dir))


def even_odd_word_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII words of even and of odd length; a kind with no word has no row."""
    return frequency.even_odd_word_lengths(lines(spark, tables_dir))


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of adjacent lowercased word pairs of one line, joined by a space."""
    return frequency.bigram_count(lines(spark, tables_dir))


def palindromes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words equal to their reverse ignoring case; groups keep the word's case."""
    return frequency.palindromes(lines(spark, tables_dir))


def stop_word_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of lowercased words outside the stop-word list."""
    return frequency.stop_word_filter(lines(spark, tables_dir))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowercased words counted at least twice over all lines (a HAVING filter)."""
    return frequency.repeated_words(lines(spark, tables_dir))


def words_ending_with_s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each lowercased word whose last letter is s."""
    return frequency.words_ending_with_s(lines(spark, tables_dir))


def count_words_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example use of the generic counter: ASCII words grouped by their length."""
    return frequency.count_tokens_by(lines(spark, tables_dir), key=lambda w: F.length(w).cast("long"))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each lowercased word per file (base name of ``path``)."""
    return frequency.word_count_per_file(lines(spark, tables_dir))


def email_domain_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of loosely cleaned e-mail domains: ``(domain, n)``."""
    return logs.email_domain_count(lines(spark, tables_dir))


# Totals and averages from per-line measures.
def line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines, blank ones included: ``(n)``."""
    return _stat(spark, tables_dir, stats.LINE_COUNT)


def total_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ASCII word occurrences: ``(n)``."""
    return _stat(spark, tables_dir, stats.TOTAL_WORD_COUNT)


def sentence_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank pieces between '.', '!', '?' and line ends: ``(n)``."""
    return _stat(spark, tables_dir, stats.SENTENCE_COUNT)


def space_punctuation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code points that are neither Unicode letters nor decimal digits: ``(n)``."""
    return _stat(spark, tables_dir, stats.SPACE_PUNCTUATION_COUNT)


def words_starting_with_vowel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII words whose first letter is a vowel in either case: ``(n)``."""
    return _stat(spark, tables_dir, stats.WORDS_STARTING_WITH_VOWEL)


def capitalized_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII words whose first letter is A-Z: ``(n)``."""
    return _stat(spark, tables_dir, stats.CAPITALIZED_WORD_COUNT)


def consonant_ending_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII words whose last letter is not a vowel: ``(n)``."""
    return _stat(spark, tables_dir, stats.CONSONANT_ENDING_WORD_COUNT)


def words_with_two_vowels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII words with at least two vowels, repeats included: ``(n)``."""
    return _stat(spark, tables_dir, stats.WORDS_WITH_TWO_VOWELS)


def average_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean length of ASCII word occurrences; NULL without words: ``(average)``."""
    return _stat(spark, tables_dir, stats.AVERAGE_WORD_LENGTH)


def average_words_per_sentence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean words per sentence piece, over pieces with words: ``(average)``."""
    return _stat(spark, tables_dir, stats.AVERAGE_WORDS_PER_SENTENCE)


def vowel_consonant_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letters in aeiou against all other letters of the lowercased lines."""
    return _stat(spark, tables_dir, stats.VOWEL_CONSONANT_COUNT)


def sum_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum of all digit runs as decimal(38,0); NULL without numbers."""
    return _stat(spark, tables_dir, stats.SUM_NUMBERS)


def average_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value of all digit runs; NULL without numbers."""
    return _stat(spark, tables_dir, stats.AVERAGE_NUMBER)


def max_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest digit run by value as decimal(38,0); NULL without numbers."""
    return _stat(spark, tables_dir, stats.MAX_NUMBER)


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct lowercased ASCII words: ``(n)``."""
    return stats.distinct_word_count(lines(spark, tables_dir))


# One row per line.
def words_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII words on each line, 0 if none: ``(path, line_offset, n)``."""
    return _stat(spark, tables_dir, stats.WORDS_PER_LINE)


def numbers_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digit runs on each line, 0 if none: ``(path, line_offset, n)``."""
    return _stat(spark, tables_dir, stats.NUMBERS_PER_LINE)


def longest_word_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest ASCII word of each line, leftmost on a tie, '' if none."""
    return _stat(spark, tables_dir, stats.LONGEST_WORD_PER_LINE)


def upper_case_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line uppercased with the full Unicode mapping (ß gives SS): ``(line)``."""
    return stats.upper_case_lines(lines(spark, tables_dir))


# Per file.
def total_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII words per file (base name); a file without words has no row."""
    return perfile.total_words_per_file_from_measures(measured(spark, tables_dir, ("words",)))


def lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty lines per file (base name); a line of spaces counts."""
    return perfile.lines_per_file_from_measures(measured(spark, tables_dir, ("nonempty_lines",)))


def file_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, non-empty lines, ASCII words, UTF-8 bytes and digit runs per path."""
    return perfile.file_statistics_from_measures(measured(spark, tables_dir, perfile.FILE_STATISTICS_MEASURES))


def number_stats_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, exact sum and maximum of digit runs per file (base name)."""
    return perfile.number_stats_per_file(lines(spark, tables_dir))


def approx_distinct_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of each file's lowercased vocabulary: ``(file, estimate)``."""
    return perfile.approx_distinct_words_per_file(lines(spark, tables_dir))


def top_words_per_file(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-stop lowercased words of each file (base name)."""
    return perfile.top_words_per_file(lines(spark, tables_dir), k)


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each lowercased word, the sorted distinct paths holding it."""
    return perfile.inverted_index(lines(spark, tables_dir))


def inverted_index_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One posting per lowercased word and path that holds it: ``(word, path, n)``."""
    return perfile.inverted_index_postings(lines(spark, tables_dir))


def sentence_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank sentence pieces per number of ASCII words in them: ``(words, pieces)``."""
    return stats.sentence_length_histogram(lines(spark, tables_dir))


def upload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each upload of the corpus brought: lines, words and distinct words."""
    return perfile.upload_profile(corpus(spark, tables_dir))


def tf_idf_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term frequency, document frequency and tf-idf of each word per path."""
    return perfile.tf_idf_per_file(lines(spark, tables_dir))


# Orders, top-k and extremes.
def alphabetical_word_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowercased vocabulary with counts, in one global byte order of word."""
    return ranking.alphabetical_word_sort(lines(spark, tables_dir))


def top_frequent_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent lowercased words; ties by word; none if k <= 0."""
    return ranking.top_frequent_words(lines(spark, tables_dir), k)


def most_frequent_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent lowercased word; the first in byte order wins a tie."""
    return ranking.most_frequent_word(lines(spark, tables_dir))


def longest_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct Unicode tokens of the greatest code-point length, case kept."""
    return ranking.longest_words(lines(spark, tables_dir))


def shortest_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of an ASCII word of the least length, case kept."""
    return ranking.shortest_words(lines(spark, tables_dir))


def anagram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ASCII word occurrence with its sorted-letter signature."""
    return ranking.anagram_groups(lines(spark, tables_dir))


def anagram_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signatures shared by at least two distinct lowercased words."""
    return ranking.anagram_sets(lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, phi: float = 0.001) -> DataFrame:
    """Heavy-hitter lowercased words: every word with count >= phi * total."""
    return ranking.approx_top_words(lines(spark, tables_dir), phi)


def approx_distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct lowercased words: ``(estimate)``."""
    return ranking.approx_distinct_word_count(lines(spark, tables_dir))


# Profile.
def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: files, lines, words, distinct words, sentences, average word length.

    Line-level totals come from per-line measures of the current lines; the
    distinct-word count is a scalar subquery over the same lines, which reuses
    their dedupe shuffle, so the text is scanned and shuffled once.
    """
    current = lines(spark, tables_dir)
    m = measure(current, ("lines", "words", "ascii_letters", "sentences"), keep=("path",))
    distinct_words = stats.distinct_word_count(current).scalar()
    totals = m.agg(
        F.count_distinct("path").cast("long").alias("files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("words"), F.lit(0)).cast("long").alias("words"),
        F.coalesce(F.sum("sentences"), F.lit(0)).cast("long").alias("sentences"),
        F.try_divide(F.sum("ascii_letters"), F.sum("words")).cast("double").alias("average_word_length"),
    )
    return totals.select(
        "files", "lines", "words", distinct_words.alias("distinct_words"), "sentences", "average_word_length"
    )


def word_collocations(spark: SparkSession, tables_dir: str, least: int = 5) -> DataFrame:
    """Word pairs that stand together more often than their single frequencies suggest.

    The pair counts are written once and read back for the pairs and all totals.
    """
    folder = fresh_folder(spark, "bigrams")
    bigram_count(spark, tables_dir).write.parquet(folder)
    return frequency.word_collocations(spark.read.parquet(folder), least)


def file_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that each re-upload of a file added and removed."""
    return perfile.version_changes(corpus(spark, tables_dir).select(*VERSION_KEY, "line").distinct())


def write_version_edits(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Write the shortest list of line insertions and deletions that leads to each version of a file from the
    one before to ``<output>/edits``, and return the compared versions."""
    uploads = corpus(spark, tables_dir).select(*VERSION_KEY, "line")
    pairs = _written(rearranged.version_pairs(uploads.select(*VERSION_KEY).distinct()), "version_pairs")
    texts = _written(rearranged.lines_of_pairs(uploads, pairs), "version_lines")
    edits = rearranged.shortest_edits(texts).join(texts, ["pair", "inserted", "line_offset"])
    edits.join(pairs.select("pair", "path", "loaded_at"), "pair").write.parquet(f"{output}/edits")
    return pairs


def moved_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that each re-upload of a file kept in order, moved, added and removed."""
    output = fresh_folder(spark, "version_edits")
    pairs = write_version_edits(spark, tables_dir, output)
    return rearranged.rearranged(pairs, spark.read.parquet(f"{output}/edits"))


def keyword_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords of the corpus: every word with a rank for how well it is linked to other important words."""
    return keywords.keyword_rank(keywords.word_links(lines(spark, tables_dir)), _written)


def corpus_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Themes of the corpus, and each file's share of each theme."""
    return topics.corpus_topics(lines(spark, tables_dir), _written)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below the checkpoint folder and read it back."""
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def misspelled_words(spark: SparkSession, tables_dir: str, least_letters: int = 4, times: int = 10) -> DataFrame:
    """Words one edit away from a word that is ``times`` as frequent, which was probably meant."""
    vocabulary = spelling.whole_word_count(lines(spark, tables_dir), least_letters)
    return spelling.misspelled_words(_written(vocabulary, "vocabulary"), times)


def phrase_search(spark: SparkSession, tables_dir: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Every place where one of the phrases occurs, from a freshly written search index."""
    folder = fresh_folder(spark, "search_index")
    write_search_index(lines(spark, tables_dir), folder)
    return find_phrases(spark, folder, phrases)


def ranked_file_search(spark: SparkSession, tables_dir: str, queries: Sequence[str] = FILE_QUERIES, k: int = 10) -> DataFrame:
    """The ``k`` files that match each query best, from a freshly written search index."""
    folder = fresh_folder(spark, "search_index")
    write_search_index(lines(spark, tables_dir), folder)
    return rank_files(spark, folder, queries, k)
