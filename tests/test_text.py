"""Tokenisers, normalisation, tie rules and integer statistics on hand-built rows."""

from conftest import write_tables
from lexlink.operators import ranking, text
from lexlink.operators.stats import integer_statistics
from lexlink.plans import titles
from lexlink.sources.stopwords import DEFAULT_STOP_WORDS, stop_word_frame

LINES = [
    (0, 1, "List_of_counties_in_New_York"),
    (1, 2, "New_York_(state)"),
    (2, 3, "The_New_School"),
    (3, 4, "list_of_schools"),
    (4, 5, "Apollo_11's_C++_(film)"),
    (5, 6, ""),
]
LINE_SCHEMA = "line_no bigint, page_id bigint, text string"


def _tables(spark, scratch, extra_lines=()):
    return write_tables(spark, scratch,
                        title_lines=(LINES + list(extra_lines), LINE_SCHEMA),
                        stop_words=([(w,) for w in DEFAULT_STOP_WORDS], "word string"))


def _pairs(df, key="word"):
    return sorted((r[key], r["cnt"]) for r in df.collect())


def test_default_stop_list_is_sparks_english_prefix(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert list(DEFAULT_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")[:127]


def test_title_count_counts_occurrences(spark, scratch):
    got = dict(_pairs(titles.title_count_job(spark, _tables(spark, scratch))))
    assert got == {"new": 3, "list": 2, "york": 2, "counties": 1, "state": 1, "school": 1,
                   "schools": 1, "apollo": 1, "11's": 1, "c++": 1, "film": 1}


def test_top_titles_greater_word_wins_ties(spark, scratch):
    top = titles.top_titles_job(spark, _tables(spark, scratch), n=2)
    assert [(r.word, r.cnt) for r in top.collect()] == [("york", 2), ("new", 3)]
    assert titles.top_titles_job(spark, scratch, n=0).count() == 0


def test_sort_by_frequency_smaller_word_wins_ties(spark, scratch):
    ranked = titles.sort_by_frequency(spark, _tables(spark, scratch)).orderBy("position").collect()
    assert [(r.position, r.word, r.cnt) for r in ranked[:3]] == [(1, "new", 3), (2, "list", 2), (3, "york", 2)]
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))


def test_cased_count_keeps_case_and_drops_the(spark, scratch):
    got = dict(_pairs(titles.cased_word_count(spark, _tables(spark, scratch))))
    assert got["New"] == 3 and got["York"] == 2 and got["List"] == 1 and got["list"] == 1
    assert "The" not in got and "of" not in got
    top = titles.top_cased_words_job(spark, scratch, n=2).collect()
    assert [(r.word, r.cnt) for r in top] == [("York", 2), ("New", 3)]


def test_statistics_use_truncated_mean(spark):
    counts = spark.createDataFrame([(c,) for c in (10, 10, 10, 10, 14)], "cnt bigint")
    got = {r.stat: r.value for r in integer_statistics(counts).collect()}
    assert got == {"Mean": 10, "Sum": 54, "Min": 10, "Max": 14, "Var": 3}
    saved = spark.createDataFrame([(c,) for c in (1020, 1065, 1077, 1684, 1948)], "cnt bigint")
    got = {r.stat: r.value for r in integer_statistics(saved).collect()}
    assert got == {"Mean": 1358, "Sum": 6794, "Min": 1020, "Max": 1948, "Var": 146686}
    values = [0, 0, 0, 0, 2**32]  # squares sum past 2^63, Var itself fits
    huge = spark.createDataFrame([(c,) for c in values], "cnt bigint")
    mean = sum(values) // 5
    got = {r.stat: r.value for r in integer_statistics(huge).collect()}
    assert got["Var"] == sum((v - mean) ** 2 for v in values) // 5
    assert integer_statistics(counts.where("cnt < 0")).count() == 0


def test_statistics_of_top_three(spark, scratch):
    got = {r.stat: r.value for r in integer_statistics(
        ranking.top_n(titles.title_count_job(spark, _tables(spark, scratch)), "word", 3)).collect()}
    assert got == {"Mean": 2, "Sum": 7, "Min": 2, "Max": 3, "Var": 0}


def test_control_character_token_is_an_empty_word(spark, scratch):
    tables = _tables(spark, scratch, [(6, 7, "alpha_\x01_beta\r"), (7, None, None), (8, 8, "a\nlist")])
    got = dict(_pairs(titles.title_count_job(spark, tables)))
    assert got[""] == 1 and got["alpha"] == 1 and got["beta"] == 1 and got["list"] == 3
    raw = dict(_pairs(titles.word_count_job(spark, tables)))
    assert raw["alpha_\x01_beta"] == 1


def test_unicode_lower_case(spark):
    df = spark.createDataFrame([("İZMIR_ΟΔΟΣ_λογοσ",)], "text string")
    words = sorted(r.word for r in text.title_words(df, None).collect())
    assert words == sorted(["i̇zmir", "οδος", "λογοσ"])


def test_custom_delimiters_are_escaped(spark):
    df = spark.createDataFrame([("a^b]c-d e",)], "text string")
    got = [r.token for r in text.tokenize_delimited(df, "text", delimiters="^]-").collect()]
    assert got == ["a", "b", "c", "d", "e"]


def test_stop_list_compares_exactly(spark):
    words = spark.createDataFrame([("the",), ("and",), ("x",)], "word string")
    stops = spark.createDataFrame([("The",), ("and ",), (None,), ("x",), ("x",)], "word string")
    assert [r.word for r in text.remove_stopwords(words, stops).orderBy("word").collect()] == ["and", "the"]


def test_stop_word_hits_and_summary(spark, scratch):
    tables = _tables(spark, scratch)
    hits = {r.word: r.hits for r in titles.stop_word_hits(spark, tables).collect()}
    assert hits["of"] == 2 and hits["in"] == 1 and hits["the"] == 1 and hits["me"] == 0
    row = titles.title_token_summary(spark, tables).first()
    assert (row.lines, row.null_lines, row.tokens, row.stopped, row.kept) == (6, 0, 19, 4, 15)
    assert row.distinct_words == 11 and row.empty_words == 0


def test_validate_title_lines_reasons(spark, scratch):
    rows = [(0, 1, None), (1, 1, ""), (2, 1, " \t"), (3, 1, " padded"), (4, 1, "a\r"), (5, 1, "a\nb"),
            (6, 1, "x\x0by"), (7, 1, "w " * 600), (8, 1, "same"), (9, 1, "same"), (10, 1, "clean")]
    tables = write_tables(spark, scratch, title_lines=(rows, LINE_SCHEMA),
                          stop_words=([("a",)], "word string"))
    got = sorted((r.line_no, r.reason) for r in titles.validate_title_lines(spark, tables).collect())
    assert got == sorted([(0, "null"), (1, "empty"), (2, "blank"), (3, "padded"), (4, "carriage_return"),
                          (5, "line_break"), (6, "control"), (7, "long"), (7, "padded"),
                          (8, "repeated"), (9, "repeated")])


def test_word_line_index_lists_lines(spark, scratch):
    index = {r.word: (r.lines, list(r.line_nos)) for r in titles.word_line_index(spark, _tables(spark, scratch)).collect()}
    assert index["new"] == (3, [0, 1, 2]) and index["list"] == (2, [0, 3])


def test_counts_survive_repartitioning(spark, scratch):
    tables = _tables(spark, scratch)
    lines = spark.read.parquet(f"{tables}/title_lines.parquet")
    stops = stop_word_frame(spark)
    a = _pairs(text.title_count(lines, stops))
    b = _pairs(text.title_count(lines.repartition(7), stops.repartition(3)))
    assert a == b and sum(c for _, c in a) == 15


def test_top_n_per_group_keeps_n_per_group(spark):
    rows = [("g1", f"w{i}", i % 4) for i in range(40)] + [("g2", "z", 1)]
    counts = spark.createDataFrame(rows, "g string, word string, cnt bigint")
    top = ranking.top_n_per_group(counts, ["g"], "word", 3).collect()
    g1 = sorted((r.cnt, r.word) for r in top if r.g == "g1")
    expected = sorted(sorted(((c, w) for g, w, c in rows if g == "g1"), reverse=True)[:3])
    assert g1 == expected
    assert [(r.word, r.cnt) for r in top if r.g == "g2"] == [("z", 1)]


def test_heavy_hitter_bounds(spark):
    rows = [("hot",)] * 300 + [("warm",)] * 30 + [(f"c{i}",) for i in range(20000)]
    df = spark.createDataFrame(rows, "word string")
    from lexlink.operators.sketches import heavy_hitters
    got = {r.word: r.est for r in heavy_hitters(df, "word").collect()}
    assert got == {"hot": 300.0, "warm": 30.0}


def test_text_compositions(spark, scratch):
    tables = _tables(spark, scratch)
    lines = spark.read.parquet(f"{tables}/title_lines.parquet")
    stops = stop_word_frame(spark)
    assert [(r.word, r.cnt) for r in text.top_titles(lines, stops, n=2).collect()] == [("york", 2), ("new", 3)]
    assert [(r.word, r.cnt) for r in text.top_cased_words(lines, n=2).collect()] == [("York", 2), ("New", 3)]
    stats = {r.stat: r.value for r in text.top_title_statistics(lines, stops, n=3).collect()}
    assert stats == {"Mean": 2, "Sum": 7, "Min": 2, "Max": 3, "Var": 0}
