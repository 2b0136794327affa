"""Hand-derived cases for the word counts, the sort and the join."""

from __future__ import annotations

import pytest

from wordloom.operators.segment import Dictionary, segment_lines
from wordloom.plans import han, logs, prose, saved_counts


def lines_df(spark, lines, path="/f/doc.txt"):
    rows = [(path, i * 1000, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, byte_offset bigint, line string")


def as_dict(df, key="word", value="cnt"):
    return {r[key]: r[value] for r in df.collect()}


def test_whitespace_count(spark):
    lines = lines_df(spark, ["the cat  The", "", "\tthe cat,\fdog ", "a\x0bb x\xa0y"])
    assert as_dict(prose.word_frequencies(lines)) == {
        "the": 2, "cat": 1, "The": 1, "cat,": 1, "dog": 1, "a\x0bb": 1, "x\xa0y": 1,
    }


def test_cleaned_count_keeps_empty_word(spark):
    lines = lines_df(spark, ["Hello, world!", " a  b  ", "", "   ", "--- don't", "a\tb café 中文。"])
    assert as_dict(prose.clean_word_frequencies(lines)) == {
        "": 4, "Hello": 1, "world": 1, "a": 1, "b": 1, "dont": 1, "ab": 1, "caf": 1, "中文": 1,
    }


def test_length_buckets_count_utf16_units(spark):
    lines = lines_df(spark, ["abc abcd abcde abcdef abc", "中文中文中 😀😀😀"])
    rows = {r["word"]: (r["cnt"], r["bucket"]) for r in prose.bucketed_word_frequencies(lines).collect()}
    assert rows == {
        "abc": (2, 1), "abcd": (1, 1), "abcde": (1, 1), "中文中文中": (1, 1), "abcdef": (1, 0), "😀😀😀": (1, 0),
    }
    short3 = {r["word"] for r in prose.bucketed_word_frequencies(lines, threshold=3).collect() if r["bucket"] == 1}
    assert short3 == {"abc"}


@pytest.mark.parametrize(
    "line, written, intended",
    [
        ("the Cat sat Down", ["Cat", "Down"], ["the", "sat"]),
        ("a b c d", ["b", "d"], ["a", "b", "c", "d"]),
        ("The cat sat", ["sat"], ["cat", "sat"]),
        ("A 1 été", [], []),
        ("a b c", ["b"], ["a", "b", "c"]),
        ("Xa b  ", [], ["b"]),
    ],
)
def test_filter_job_both_readings(spark, line, written, intended):
    lines = lines_df(spark, [line])
    got = prose.follower_frequencies(lines)
    assert sorted(r["word"] for r in got.collect() for _ in range(r["cnt"])) == sorted(written)
    got = prose.lowercase_word_frequencies(lines)
    assert sorted(r["word"] for r in got.collect() for _ in range(r["cnt"])) == sorted(intended)


def test_follower_errors_reported(spark):
    lines = lines_df(spark, ["a b c", "Xa b  ", "a b"])
    assert prose.follower_error_lines(lines).count() == 2


def test_saved_count_sort(spark):
    lines = lines_df(spark, ["b\t10", "a\t2", "c 2 d -1 odd", "a +007", "\t4", ""])
    rows = [(r["word"], r["cnt"], r["position"]) for r in saved_counts.ordered_pairs(lines).orderBy("position").collect()]
    assert rows == [("d", -1, 1), ("a", 2, 2), ("c", 2, 3), ("a", 7, 4), ("b", 10, 5)]


@pytest.mark.parametrize("line", ["x y", "x 1.5", "x 2147483648", "x 1L", "x 1e3", "x １２"])
def test_malformed_counts(spark, line):
    lines = lines_df(spark, [line])
    assert saved_counts.saved_pairs(lines).count() == 0
    assert [r["reason"] for r in saved_counts.quarantined_lines(lines).collect()] == ["bad_count"]


def test_count_limits_and_padding(spark):
    lines = lines_df(spark, ["x -2147483648 y 2147483647", "\x0b\t4"])
    got = {(r["word"], r["cnt"]) for r in saved_counts.saved_pairs(lines).collect()}
    assert got == {("x", -2147483648), ("y", 2147483647), ("", 4)}


def test_user_action_join(spark):
    files = {
        "/logs/h/users.txt": "1\tAnn\tF\n1\tAnn2\tF\textra\n2\tBo\tM\n \t \n\tNoKey\tX\n4\t\tM\n",
        "/logs/h/actions.txt": "1\tlogin\tt1\tip1\n1\tlogout\tt2\tip1\n01\tlogin\tt3\tip2\n3\tlogin\tt4\tip3\n"
        "\tping\tt5\tip4\n4\t\"q\tt6\tip5\n",
        "/logs/h/user_action.txt": "3\tCy\tM\tz\n",
        "/logs/h/login_logs.txt": "2\tlogin\tt7\tip6\n",
        "/logs/h/Users2.txt": "1\tZed\tM\n",
    }
    rows = []
    for path, text in files.items():
        offset = 0
        for line in text.split("\n")[:-1]:
            rows.append((path, offset, line))
            offset += len(line.encode()) + 1
    lines = spark.createDataFrame(rows, "path string, byte_offset bigint, line string")
    got = sorted(tuple(r) for r in logs.user_action_rows(lines).collect())
    assert got == sorted([
        ("1", "Ann", "F", "login", "t1", "ip1"),
        ("1", "Ann", "F", "logout", "t2", "ip1"),
        ("1", "Ann2", "F", "login", "t1", "ip1"),
        ("1", "Ann2", "F", "logout", "t2", "ip1"),
        ("3", "Cy", "M", "login", "t4", "ip3"),
        ("", "NoKey", "X", "ping", "t5", "ip4"),
        ("4", "", "M", '"q', "t6", "ip5"),
    ])


def test_short_user_lines_are_malformed(spark):
    from wordloom.operators.records import malformed_records, user_records

    lines = lines_df(spark, ["5\tDi", "5\tDi\t", "5\tDi\t\tx"], path="/logs/h/users.txt")
    assert [tuple(r)[2:] for r in user_records(lines).collect()] == [("5", "Di", "")]
    assert malformed_records(lines).count() == 2


def test_segmentation_longest_match(spark):
    terms = spark.createDataFrame(
        [(t, None, None) for t in ["大数据", "数据", "分析", "数据分析", "研究", "研究生", "生命", " 分析　", ""]],
        "term string, freq bigint, tag string",
    )
    lines = lines_df(spark, ["我爱大数据", "数据分析，Spark 4", "研究生命"])
    counts = as_dict(han.segmented_frequencies(lines, Dictionary(terms)))
    assert counts == {"我": 1, "爱": 1, "大数据": 1, "数据分析": 1, "spark": 1, "4": 1, "研究生": 1, "命": 1}


def test_segment_sequence_and_fallbacks(spark):
    terms = spark.createDataFrame([("研究生", None, None), ("生命", None, None)], "term string, freq bigint, tag string")
    lines = lines_df(spark, ["研究生命 AB12c 命"])
    d = Dictionary(terms)
    seq = [(r["seq"], r["word"]) for r in han.word_sequence(lines, d).orderBy("seq").collect()]
    assert seq == [(0, "研究生"), (1, "命"), (2, "ab12c"), (3, "命")]
    assert as_dict(han.fallback_chars(lines, d), "ch", "cnt") == {"命": 2}
    assert as_dict(han.term_usage(lines, d), "term", "hits") == {"研究生": 1, "生命": 0}


def test_repeated_line_counts_once(spark):
    rows = [("/f/a", 0, "x y"), ("/f/a", 0, "x y"), ("/f/a", 4, "x")]
    lines = spark.createDataFrame(rows, "path string, byte_offset bigint, line string")
    from wordloom.sources.tables import distinct_lines

    assert as_dict(prose.word_frequencies(distinct_lines(lines))) == {"x": 2, "y": 1}


def test_han_characters_above_bmp(spark):
    lines = lines_df(spark, ["中𠀀㐀a\U0002A6DF\U0002A6E0"])
    assert as_dict(han.ideograph_frequencies(lines), "ch", "cnt") == {"中": 1, "𠀀": 1, "㐀": 1, "\U0002A6DF": 1}


def test_new_words_of_any_length_have_true_counts(spark):
    # Made-up text: a six-character word among runs of one to six characters.
    word = "\u5f00\u653e\u6e90\u4ee3\u7801\u5e93"
    texts = [word] * 5 + ["\u5929", "\u5929\u5730", "\u5730\u5929\u4eba", "\u5929\u4eba\u5730\u5929"] * 6
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "path string, byte_offset long, line string")
    terms = spark.createDataFrame([(word[:2], 1, "n")], "term string, freq long, tag string")
    found = {r["word"]: r["freq"] for r in han.new_word_candidates(lines, Dictionary(terms), 5, 0.0).collect()}
    assert found[word] == 5
    assert word[:2] not in found
    for w, freq in found.items():
        assert freq == sum(t.startswith(w, i) for t in texts for i in range(len(t)))


def test_no_new_words_without_han_text(spark):
    lines = spark.createDataFrame([("f", 0, "abc"), ("f", 4, None)], "path string, byte_offset long, line string")
    terms = spark.createDataFrame([], "term string, freq long, tag string")
    assert han.new_word_candidates(lines, Dictionary(terms)).count() == 0
