"""Jobs that compare titles as names of pages, and title words with saved counts."""

from datetime import datetime

import pytest

import oracle
from conftest import write_tables
from lexlink.operators import subjects as S
from lexlink.operators import text
from lexlink.plans import subjects, titles

CASES = [(subjects.duplicate_pages_job, subjects.DUPLICATE_PAGES_SQL),
         (subjects.unlinked_mentions_job, subjects.UNLINKED_MENTIONS_SQL)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = oracle.data_dir(scale)
    got, want = oracle.spark_rows(query(spark, folder)), oracle.duck_rows(oracle.duck_connection(folder), sql)
    assert got == want and want, oracle.diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinctive_words_match_reference_sql(spark, scale):
    folder = oracle.data_dir(scale)
    got = {r[0]: r[1:] for r in map(tuple, subjects.distinctive_words_job(spark, folder).collect())}
    want = {r[0]: r[1:] for r in oracle.duck_connection(folder).sql(subjects.DISTINCTIVE_WORDS_SQL).fetchall()}
    assert got.keys() == want.keys() and want
    # The statement adds logarithms of ratios near 1, which costs it some digits.
    assert all(got[k] == pytest.approx(want[k], rel=1e-8) for k in want)


def _tables(spark, folder, names, links):
    rows = [(i, page, name) for i, (page, name) in enumerate(names)]
    feed = [(i, datetime(2024, 5, 1), line) for i, line in enumerate(links)]
    return write_tables(spark, folder, title_lines=(rows, "line_no bigint, page_id bigint, text string"),
                        link_lines=(feed, "line_id bigint, fetched_at timestamp, line string"))


def test_duplicates_chain_over_names(spark, scratch):
    names = [(1, "A_b"), (2, "a b!"), (2, "c"), (3, "C"), (4, "d"), (4, "D"), (None, "d"), (5, "!"), (6, "?"), (8, "e"), (7, "E")]
    _tables(spark, scratch, names, ["9: 1 3 3 3", "8: 2"])
    assert {tuple(r) for r in subjects.duplicate_pages_job(spark, scratch).collect()} == {(1, 3, 5), (2, 3, 5), (7, 8, 0)}


@pytest.mark.parametrize("key_words", [2, 3, 16])
def test_mentions_of_whole_names(spark, scratch, monkeypatch, key_words):
    monkeypatch.setattr(S, "NAME_KEY_WORDS", key_words)
    names = [(1, "red fox"), (2, "the Red_Fox runs far"), (3, "red fox runs"), (4, "fox"), (5, "big cat"), (6, "Big Cat"),
             (7, "a big cat"), (8, "red foxes run"), (9, "red fox runs fast")]
    _tables(spark, scratch, names, ["2: 1", "x: 3"])
    assert {tuple(r) for r in subjects.unlinked_mentions_job(spark, scratch).collect()} == {
        (2, 3), (3, 1), (9, 1), (9, 3)}


def test_only_links_of_pages_that_mention_others_are_unpacked(spark, scratch):
    _tables(spark, scratch, [(1, "red fox"), (2, "the red fox")], ["3: 1 2"])
    plan = subjects.unlinked_mentions_job(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.find("explode(dsts") < plan.find("Join LeftSemi")  # the first steps of a plan are printed last


def test_frequent_lines_are_found_without_a_shuffle(spark):
    folder = oracle.data_dir("sf0.001")
    lines = spark.read.parquet(f"{folder}/title_lines.parquet").where("length(text) > 0").select("line_no", "text")
    want = {r.line_no for r in text.repeated_lines(lines).collect()}
    assert want == {r.line_no for r in text.repeated_lines(lines, frequent=1).collect()} and want
    assert want == {r.line_no for r in titles.validate_title_lines(spark, folder).where("reason = 'repeated'").collect()}
