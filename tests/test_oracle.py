"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_over, tables_dir
from wordloom.jobs import corpus, corpus_sql, keyed, keyed_sql, logs, logs_sql

ORDERED = {"inverted_index_postings", "alphabetical_word_sort", "anagram_groups", "top_frequent_words", "most_frequent_word"}

CASES = {
    "word_count": (corpus.word_count, corpus_sql.WORD_COUNT),
    "case_insensitive_word_count": (corpus.case_insensitive_word_count, corpus_sql.CASE_INSENSITIVE_WORD_COUNT),
    "word_length_count": (corpus.word_length_count, corpus_sql.WORD_LENGTH_COUNT),
    "character_count": (corpus.character_count, corpus_sql.CHARACTER_COUNT),
    "first_letter_count": (corpus.first_letter_count, corpus_sql.FIRST_LETTER_COUNT),
    "last_letter_count": (corpus.last_letter_count, corpus_sql.LAST_LETTER_COUNT),
    "vowel_consonant_count": (corpus.vowel_consonant_count, corpus_sql.VOWEL_CONSONANT_COUNT),
    "reverse_word_count": (corpus.reverse_word_count, corpus_sql.REVERSE_WORD_COUNT),
    "even_odd_word_lengths": (corpus.even_odd_word_lengths, corpus_sql.EVEN_ODD_WORD_LENGTHS),
    "bigram_count": (corpus.bigram_count, corpus_sql.BIGRAM_COUNT),
    "palindromes": (corpus.palindromes, corpus_sql.PALINDROMES),
    "stop_word_filter": (corpus.stop_word_filter, corpus_sql.STOP_WORD_FILTER),
    "repeated_words": (corpus.repeated_words, corpus_sql.REPEATED_WORDS),
    "words_ending_with_s": (corpus.words_ending_with_s, corpus_sql.WORDS_ENDING_WITH_S),
    "count_words_by_length": (corpus.count_words_by_length, corpus_sql.COUNT_WORDS_BY_LENGTH),
    "email_domain_count": (corpus.email_domain_count, corpus_sql.EMAIL_DOMAIN_COUNT),
    "line_count": (corpus.line_count, corpus_sql.LINE_COUNT),
    "total_word_count": (corpus.total_word_count, corpus_sql.TOTAL_WORD_COUNT),
    "distinct_word_count": (corpus.distinct_word_count, corpus_sql.DISTINCT_WORD_COUNT),
    "average_word_length": (corpus.average_word_length, corpus_sql.AVERAGE_WORD_LENGTH),
    "sentence_count": (corpus.sentence_count, corpus_sql.SENTENCE_COUNT),
    "average_words_per_sentence": (corpus.average_words_per_sentence, corpus_sql.AVERAGE_WORDS_PER_SENTENCE),
    "space_punctuation_count": (corpus.space_punctuation_count, corpus_sql.SPACE_PUNCTUATION_COUNT),
    "words_starting_with_vowel": (corpus.words_starting_with_vowel, corpus_sql.WORDS_STARTING_WITH_VOWEL),
    "capitalized_word_count": (corpus.capitalized_word_count, corpus_sql.CAPITALIZED_WORD_COUNT),
    "consonant_ending_word_count": (corpus.consonant_ending_word_count, corpus_sql.CONSONANT_ENDING_WORD_COUNT),
    "words_with_two_vowels": (corpus.words_with_two_vowels, corpus_sql.WORDS_WITH_TWO_VOWELS),
    "sum_numbers": (corpus.sum_numbers, corpus_sql.SUM_NUMBERS),
    "average_number": (corpus.average_number, corpus_sql.AVERAGE_NUMBER),
    "max_number": (corpus.max_number, corpus_sql.MAX_NUMBER),
    "corpus_summary": (corpus.corpus_summary, corpus_sql.CORPUS_SUMMARY),
    "words_per_line": (corpus.words_per_line, corpus_sql.WORDS_PER_LINE),
    "numbers_per_line": (corpus.numbers_per_line, corpus_sql.NUMBERS_PER_LINE),
    "longest_word_per_line": (corpus.longest_word_per_line, corpus_sql.LONGEST_WORD_PER_LINE),
    "word_count_per_file": (corpus.word_count_per_file, corpus_sql.WORD_COUNT_PER_FILE),
    "total_words_per_file": (corpus.total_words_per_file, corpus_sql.TOTAL_WORDS_PER_FILE),
    "lines_per_file": (corpus.lines_per_file, corpus_sql.LINES_PER_FILE),
    "file_statistics": (corpus.file_statistics, corpus_sql.FILE_STATISTICS),
    "number_stats_per_file": (corpus.number_stats_per_file, corpus_sql.NUMBER_STATS_PER_FILE),
    "top_words_per_file": (corpus.top_words_per_file, corpus_sql.TOP_WORDS_PER_FILE),
    "inverted_index": (corpus.inverted_index, corpus_sql.INVERTED_INDEX),
    "tf_idf_per_file": (corpus.tf_idf_per_file, corpus_sql.TF_IDF_PER_FILE),
    "inverted_index_postings": (corpus.inverted_index_postings, corpus_sql.INVERTED_INDEX_POSTINGS),
    "sentence_length_histogram": (corpus.sentence_length_histogram, corpus_sql.SENTENCE_LENGTH_HISTOGRAM),
    "upload_profile": (corpus.upload_profile, corpus_sql.UPLOAD_PROFILE),
    "alphabetical_word_sort": (corpus.alphabetical_word_sort, corpus_sql.ALPHABETICAL_WORD_SORT),
    "anagram_groups": (corpus.anagram_groups, corpus_sql.ANAGRAM_GROUPS),
    "anagram_sets": (corpus.anagram_sets, corpus_sql.ANAGRAM_SETS),
    "most_frequent_word": (corpus.most_frequent_word, corpus_sql.MOST_FREQUENT_WORD),
    "top_frequent_words": (corpus.top_frequent_words, corpus_sql.TOP_FREQUENT_WORDS),
    "longest_words": (corpus.longest_words, corpus_sql.LONGEST_WORDS),
    "shortest_words": (corpus.shortest_words, corpus_sql.SHORTEST_WORDS),
    "approx_top_words": (corpus.approx_top_words, corpus_sql.APPROX_TOP_WORDS),
    "parse_reading_lines": (keyed.parse_reading_lines, keyed_sql.PARSE_READING_LINES),
    "parse_salary_lines": (keyed.parse_salary_lines, keyed_sql.PARSE_SALARY_LINES),
    "reading_line_validation": (keyed.reading_line_validation, keyed_sql.READING_LINE_VALIDATION),
    "salary_line_validation": (keyed.salary_line_validation, keyed_sql.SALARY_LINE_VALIDATION),
    "max_temperature": (keyed.max_temperature, keyed_sql.MAX_TEMPERATURE),
    "min_temperature": (keyed.min_temperature, keyed_sql.MIN_TEMPERATURE),
    "average_temperature": (keyed.average_temperature, keyed_sql.AVERAGE_TEMPERATURE),
    "temperature_summary_by_year": (keyed.temperature_summary_by_year, keyed_sql.TEMPERATURE_SUMMARY_BY_YEAR),
    "temperature_range_per_station_year": (
        keyed.temperature_range_per_station_year,
        keyed_sql.TEMPERATURE_RANGE_PER_STATION_YEAR,
    ),
    "average_salary": (keyed.average_salary, keyed_sql.AVERAGE_SALARY),
    "max_salary": (keyed.max_salary, keyed_sql.MAX_SALARY),
    "total_salary": (keyed.total_salary, keyed_sql.TOTAL_SALARY),
    "salary_summary_by_dept": (keyed.salary_summary_by_dept, keyed_sql.SALARY_SUMMARY_BY_DEPT),
    "log_level_count": (logs.log_level_count, logs_sql.LOG_LEVEL_COUNT),
    "log_level_count_per_service": (logs.log_level_count_per_service, logs_sql.LOG_LEVEL_COUNT_PER_SERVICE),
    "error_share_by_service_day": (logs.error_share_by_service_day, logs_sql.ERROR_SHARE_BY_SERVICE_DAY),
    "email_domain_count_in_logs": (logs.email_domain_count_in_logs, logs_sql.EMAIL_DOMAIN_COUNT_IN_LOGS),
    "log_arrival_audit": (logs.log_arrival_audit, logs_sql.LOG_ARRIVAL_AUDIT),
    "ip_address_count": (logs.ip_address_count, logs_sql.IP_ADDRESS_COUNT),
    "top_client_ips_per_day": (logs.top_client_ips_per_day, logs_sql.TOP_CLIENT_IPS_PER_DAY),
    "word_collocations": (corpus.word_collocations, corpus_sql.WORD_COLLOCATIONS),
    "file_version_changes": (corpus.file_version_changes, corpus_sql.FILE_VERSION_CHANGES),
    "misspelled_words": (corpus.misspelled_words, corpus_sql.MISSPELLED_WORDS),
    "phrase_search": (corpus.phrase_search, corpus_sql.PHRASE_SEARCH),
    "ranked_file_search": (corpus.ranked_file_search, corpus_sql.RANKED_FILE_SEARCH),
    "requests_before_errors": (logs.requests_before_errors, logs_sql.REQUESTS_BEFORE_ERRORS),
    "station_temperature_trend": (keyed.station_temperature_trend, keyed_sql.STATION_TEMPERATURE_TREND),
    "left_out_line_report": (keyed.left_out_line_report, keyed_sql.LEFT_OUT_LINE_REPORT),
    "error_pattern_digest": (logs.error_pattern_digest, logs_sql.ERROR_PATTERN_DIGEST),
    "log_event_assembly": (logs.log_event_assembly, logs_sql.LOG_EVENT_ASSEMBLY),
    "web_sessions": (logs.web_sessions, logs_sql.WEB_SESSIONS),
    "web_traffic_report": (logs.web_traffic_report, logs_sql.WEB_TRAFFIC_REPORT),
}

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = tables_dir(scale)
    df = job(spark, folder)
    expected = duck_over(folder).execute(sql).fetchall()
    expected_cols = [d[0] for d in duck_over(folder).execute(sql).description]
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
