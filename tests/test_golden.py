"""Operators on small inputs with known answers, including odd lines.

The inputs are tiny line tables built here: a two-line prose sample, number,
e-mail, log and address samples, two one-line files, and edge cases (empty
lines, lines without letters, non-ASCII words, long digit runs).
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from wordloom.functions.text import STOP_WORDS
from wordloom.operators import frequency, keyed, logs, perfile, ranking, stats

# Published worked examples of these jobs with their documented results. The e-mail addresses, log
# messages and network addresses in them are invented.
PROSE = ["Hadoop powers big data applications.", "MapReduce is a powerful tool in distributed computing."]
NUMBERS = ["Order 200 units for 5 each and 3 free", "Payment of 500 received"]
NUMBERS95 = ["Order 200 units for $95 each and 3 free", "Payment of 500 received"]
TEMPS = ["2010,45", "2010,38", "2011,41", "2011,50", "2012,29", "2012,44"]
SALARIES = ["HR,50000", "IT,70000", "IT,65000", "HR,55000", "Sales,40000", "IT,80000"]
EMAILS = ["alice@gmail.com bought 10 items", "bob@yahoo.com and carol@gmail.com met", "bob@yahoo.com"]
LOGS = ["INFO Server started", "ERROR Disk full", "WARN High memory", "INFO User logged in",
        "ERROR Connection reset", "FATAL Crash"]
IPS = ["192.168.1.1 GET /home", "10.0.0.2 POST /login", "192.168.1.1 GET /about", "172.16.0.5 GET /"]
MULTI = {"a.txt": ["one two"], "b.txt": ["two three"]}


def lines_df(spark, texts, path="f"):
    """A lines table for one file; offsets count UTF-8 bytes plus one LF per line."""
    rows, offset = [], 0
    for t in texts:
        rows.append((path, offset, t))
        offset += len(t.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "path string, line_offset bigint, line string")


def files_df(spark, files):
    rows = []
    for path, texts in files.items():
        offset = 0
        for t in texts:
            rows.append((path, offset, t))
            offset += len(t.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "path string, line_offset bigint, line string")


def rows(df):
    return [tuple(r) for r in df.collect()]


def words_of(s):
    return [(w, 1) for w in s.split()]


ALL13 = "a applications big computing data distributed hadoop in is mapreduce powerful powers tool"


def test_prose_frequencies(spark):
    p = lines_df(spark, PROSE)
    assert_same_rows(rows(frequency.case_insensitive_word_count(p)), words_of(ALL13))
    assert_same_rows(
        rows(frequency.word_length_count(p)),
        [(1, 1), (2, 2), (3, 1), (4, 2), (6, 2), (8, 1), (9, 2), (11, 1), (12, 1)],
    )
    wc = dict(rows(frequency.word_count(p)))
    assert wc["Hadoop"] == 1 and wc["MapReduce"] == 1 and wc["applications"] == 1
    cc = dict(rows(frequency.character_count(p)))
    assert (cc["a"], cc["i"], cc["o"]) == (7, 8, 8)
    assert_same_rows(
        rows(frequency.first_letter_count(p)),
        [("a", 2), ("b", 1), ("c", 1), ("d", 2), ("h", 1), ("i", 2), ("m", 1), ("p", 2), ("t", 1)],
    )
    assert_same_rows(rows(stats.vowel_consonant_count(p)), [("consonants", 45), ("vowels", 32)])
    assert_same_rows(rows(frequency.palindromes(p)), [("a", 1)])
    rev = dict(rows(frequency.reverse_word_count(p)))
    assert rev["atad"] == 1 and rev["poodaH"] == 1 and rev["snoitacilppa"] == 1
    assert_same_rows(
        rows(frequency.last_letter_count(p)),
        [("a", 2), ("d", 1), ("e", 1), ("g", 2), ("l", 2), ("n", 1), ("p", 1), ("s", 3)],
    )
    assert_same_rows(rows(frequency.even_odd_word_lengths(p)), [("even length words", 8), ("odd length words", 5)])
    assert_same_rows(
        rows(frequency.stop_word_filter(p)),
        words_of("applications big computing data distributed hadoop mapreduce powerful powers tool"),
    )
    assert rows(frequency.repeated_words(p)) == []
    assert_same_rows(rows(frequency.words_ending_with_s(p)), [("applications", 1), ("is", 1), ("powers", 1)])
    bi = dict(rows(frequency.bigram_count(p)))
    for b in ("hadoop powers", "powers big", "big data", "data applications", "mapreduce is"):
        assert bi[b] == 1
    assert len(bi) == 11


def test_prose_statistics(spark):
    p = lines_df(spark, PROSE)
    assert rows(ranking.longest_words(p)) == [("applications",)]
    assert rows(stats.average_word_length(p)) == [(5.923076923076923,)]
    assert rows(stats.line_count(p)) == [(2,)]
    assert rows(stats.distinct_word_count(p)) == [(13,)]
    assert rows(ranking.shortest_words(p)) == [("a",)]
    assert rows(stats.total_word_count(p)) == [(13,)]
    assert rows(stats.sentence_count(p)) == [(2,)]
    assert rows(stats.average_words_per_sentence(p)) == [(6.5,)]
    assert rows(stats.words_starting_with_vowel(p)) == [(4,)]
    assert rows(stats.capitalized_word_count(p)) == [(2,)]
    assert rows(stats.space_punctuation_count(p)) == [(13,)]
    assert rows(stats.consonant_ending_word_count(p)) == [(10,)]
    assert rows(stats.words_with_two_vowels(p)) == [(9,)]
    assert_same_rows(rows(stats.words_per_line(p)), [("f", 0, 5), ("f", 37, 8)])
    assert_same_rows(rows(stats.longest_word_per_line(p)), [("f", 0, "applications"), ("f", 37, "distributed")])
    assert_same_rows(
        rows(stats.upper_case_lines(p)),
        [("HADOOP POWERS BIG DATA APPLICATIONS.",), ("MAPREDUCE IS A POWERFUL TOOL IN DISTRIBUTED COMPUTING.",)],
    )


def test_prose_rankings(spark):
    p = lines_df(spark, PROSE)
    assert rows(ranking.alphabetical_word_sort(p)) == words_of(ALL13)
    assert rows(ranking.most_frequent_word(p)) == [("a", 1)]
    assert rows(ranking.top_frequent_words(p)) == [
        ("a", 1), ("applications", 1), ("big", 1), ("computing", 1), ("data", 1)
    ]
    groups = rows(ranking.anagram_groups(p))
    assert ("adhoop", "Hadoop") in groups and len(groups) == 13
    assert groups == sorted(groups)


def test_numbers(spark):
    n = lines_df(spark, NUMBERS)
    assert rows(stats.sum_numbers(n))[0][0] == 708
    assert rows(stats.max_number(n))[0][0] == 500
    assert rows(stats.average_number(n)) == [(177.0,)]
    assert rows(stats.average_number(lines_df(spark, NUMBERS95))) == [(199.5,)]
    assert_same_rows(rows(stats.numbers_per_line(n)), [("f", 0, 3), ("f", 38, 1)])


def test_keyed_records(spark):
    t = keyed.parse_key_value(lines_df(spark, TEMPS))
    assert_same_rows(rows(keyed.aggregate_by_key(t, ["maximum"])), [("2010", 45), ("2011", 50), ("2012", 44)])
    assert_same_rows(rows(keyed.aggregate_by_key(t, ["minimum"])), [("2010", 38), ("2011", 41), ("2012", 29)])
    assert_same_rows(rows(keyed.aggregate_by_key(t, ["average"])), [("2010", 41.5), ("2011", 45.5), ("2012", 36.5)])
    s = keyed.parse_key_value(lines_df(spark, SALARIES))
    assert_same_rows(
        rows(keyed.aggregate_by_key(s, ["average"])),
        [("HR", 52500.0), ("IT", 71666.66666666667), ("Sales", 40000.0)],
    )
    assert_same_rows(rows(keyed.aggregate_by_key(s, ["maximum"])), [("HR", 55000), ("IT", 80000), ("Sales", 40000)])
    assert_same_rows(rows(keyed.aggregate_by_key(s, ["total"])), [("HR", 105000), ("IT", 215000), ("Sales", 40000)])
    assert_same_rows(
        rows(keyed.aggregate_by_key(s)),
        [("HR", 105000, 2, 55000, 50000, 52500.0), ("IT", 215000, 3, 80000, 65000, 71666.66666666667),
         ("Sales", 40000, 1, 40000, 40000, 40000.0)],
    )


def test_patterns(spark):
    assert_same_rows(rows(logs.email_domain_count(lines_df(spark, EMAILS))), [("gmail.com", 2), ("yahoo.com", 2)])
    assert_same_rows(
        rows(logs.log_level_count(lines_df(spark, LOGS))), [("ERROR", 2), ("FATAL", 1), ("INFO", 2), ("WARN", 1)]
    )
    assert_same_rows(
        rows(logs.ip_address_count(lines_df(spark, IPS))), [("10.0.0.2", 1), ("172.16.0.5", 1), ("192.168.1.1", 2)]
    )


def test_multiple_files(spark):
    m = files_df(spark, MULTI)
    assert_same_rows(
        rows(frequency.word_count_per_file(m)),
        [("a.txt", "one", 1), ("a.txt", "two", 1), ("b.txt", "three", 1), ("b.txt", "two", 1)],
    )
    assert_same_rows(rows(perfile.total_words_per_file(m)), [("a.txt", 2), ("b.txt", 2)])
    assert_same_rows(rows(perfile.lines_per_file(m)), [("a.txt", 1), ("b.txt", 1)])
    assert_same_rows(rows(frequency.repeated_words(m)), [("two", 2)])
    assert_same_rows(rows(stats.words_per_line(m)), [("a.txt", 0, 2), ("b.txt", 0, 2)])


# Edge cases: each pins one rule of the line, word and number definitions.
@pytest.mark.parametrize(
    "op, texts, expected",
    [
        (stats.total_word_count, ["ab cd", "", "123"], [(2,)]),
        (frequency.first_letter_count, ["Ab", ""], [("a", 1)]),
        (stats.capitalized_word_count, ["all lower"], [(0,)]),
        (stats.average_number, ["no digits"], [(None,)]),
        (ranking.most_frequent_word, [], []),
        (ranking.longest_words, ["abc abc Abc x"], [("abc",), ("Abc",)]),
        (ranking.shortest_words, ["a bb a I", ""], [("a",), ("a",), ("I",)]),
        (ranking.anagram_groups, ["Tea eat eat"], [("aet", "Tea"), ("aet", "eat"), ("aet", "eat")]),
        (stats.space_punctuation_count, ["a\U0001F600 é1_"], [(3,)]),
        (frequency.word_count, ["café don't r2d2"], [("caf", 1), ("don", 1), ("t", 1), ("r", 1), ("d", 1)]),
        (frequency.case_insensitive_word_count, ["CAFÉ don't r2d2"],
         [("café", 1), ("don", 1), ("t", 1), ("r2d2", 1)]),
        (logs.email_domain_count, ["a@Mail-5.com. b@ c@123 d@e@f.org"], [("mail.com.", 1), ("", 1), ("ef.org", 1)]),
        (logs.ip_address_count, ["999.1.1.1 1234.5.6.7 1.2.3"], [("999.1.1.1", 1), ("234.5.6.7", 1)]),
        (stats.vowel_consonant_count, ["aéy1"], [("vowels", 1), ("consonants", 2)]),
        (frequency.palindromes, ["Noon noon ab"], [("Noon", 1), ("noon", 1)]),
        (stats.sentence_count, ["Pi is 3.14... ok", "next"], [(4,)]),
        (stats.average_words_per_sentence, ["Pi is 3.14... ok"], [(1.5,)]),
        (stats.longest_word_per_line, ["bb aa cc", "42"], [("f", 0, "bb"), ("f", 9, "")]),
        (frequency.bigram_count, ["A. b", "c", ""], [("a b", 1)]),
        (logs.log_level_count, ["INFO", "INFO ", "\tDEBUG x", "info x", "WARNING x", "  ERROR\tDisk full"],
         [("DEBUG", 1), ("ERROR", 1)]),
        (perfile.lines_per_file, ["a", "", " "], [("f", 2)]),
        (stats.sentence_count, ["  . .", "3.14"], [(3,)]),
        (stats.words_with_two_vowels, ["book Beet sky AEIOU", "x"], [(3,)]),
        (stats.consonant_ending_word_count, ["sky Tree dog", ""], [(2,)]),
        (stats.words_starting_with_vowel, ["Apple egg x Umbrella", "1a"], [(4,)]),
        (frequency.character_count, ["éÉ"], [("e", 1), ("é", 1)]),
        (stats.upper_case_lines, ["straße ﬁne"], [("STRASSE FINE",)]),
        (ranking.top_frequent_words, ["b a b a c"], [("a", 2), ("b", 2), ("c", 1)]),
    ],
)
def test_edge_cases(spark, op, texts, expected):
    got = rows(op(lines_df(spark, texts)))
    if op in (ranking.anagram_groups, ranking.top_frequent_words):
        assert got == expected
    else:
        assert_same_rows(got, expected)


def test_wide_numbers(spark):
    assert rows(stats.sum_numbers(lines_df(spark, ["4000000000 -3.14 007"])))[0][0] == 4000000024
    big = "9" * 30
    assert rows(stats.max_number(lines_df(spark, [f"x {big} 0000{big}1"])))[0][0] == int(big + "1")
    totals = rows(perfile.number_stats_per_file(lines_df(spark, [f"{big} {big}", "7"])))
    assert totals == [("f", 3, 2 * int(big) + 7, int(big))]


def test_most_frequent_ties_across_files(spark):
    m = files_df(spark, {"a": ["x x x z z"], "b": ["y y y z z"]})
    assert rows(ranking.most_frequent_word(m)) == [("z", 4)]


def test_top_k_bounds(spark):
    p = lines_df(spark, PROSE)
    assert rows(ranking.top_frequent_words(p, 0)) == []
    assert rows(ranking.top_frequent_words(p, -3)) == []
    assert len(rows(ranking.top_frequent_words(p, 100))) == 13


def test_key_value_parsing(spark):
    # Deliberately malformed CSV lines, made up for the test.
    texts = [" a , -1 ", "b,2,,", "c,", "d,1,2", ",+5", "", "e,045", "f,1.5", "g,NA",
             "h,9223372036854775808", "﻿i,3", "j,٣"]
    parsed = rows(keyed.parse_key_value(lines_df(spark, texts)))
    assert_same_rows(parsed, [("a", -1), ("b", 2), ("", 5), ("e", 45), ("﻿i", 3)])
    rejected = {r[2]: r[3] for r in rows(keyed.rejected_lines(lines_df(spark, texts)))}
    assert rejected == {
        "c,": "field_count", "d,1,2": "field_count", "": "field_count", "f,1.5": "bad_value",
        "g,NA": "bad_value", "h,9223372036854775808": "bad_value", "j,٣": "bad_value",
    }


def test_key_value_options(spark):
    texts = ["a,1,2", "b,3", "c,x"]
    assert_same_rows(rows(keyed.parse_key_value(lines_df(spark, texts), extra_fields=True)), [("a", 1), ("b", 3)])
    with pytest.raises(Exception):
        keyed.parse_key_value(lines_df(spark, texts), on_error="fail").collect()
    assert rows(keyed.parse_key_value(lines_df(spark, ["a,1", "b,2,3"]), on_error="fail")) == [("a", 1)]


def test_stop_words_are_the_classic_nineteen():
    assert len(STOP_WORDS) == 19 and "the" in STOP_WORDS and "not" not in STOP_WORDS


def test_generic_counter(spark):
    p = lines_df(spark, PROSE)
    got = rows(frequency.count_tokens_by(p, lambda w: w.endswith("s"), lambda w: w.substr(1, 1)))
    assert_same_rows(got, [("a", 1), ("i", 1), ("p", 1)])
