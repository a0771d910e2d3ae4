"""Writers and readers round-trip; plans keep work in the JVM and prune columns."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from conftest import write_tables
from lexlink.operators.numbering import number_rows
from lexlink.plans import links, sampling, titles
from lexlink.sources import lines as line_io
from lexlink.sources.links import read_adjacency


def _text_files(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(content)
    return folder


def test_statistics_file_order(spark, scratch):
    out = os.path.join(scratch, "stats")
    titles.run_top_title_statistics_job(spark, oracle.data_dir("sf0.001"), out)
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    assert [line.split("\t")[0] for line in open(os.path.join(out, part))] == ["Mean", "Sum", "Min", "Max", "Var"]


def test_orphan_ids_are_written_ascending(spark, scratch):
    out = os.path.join(scratch, "orphans")
    links.run_orphan_pages_job(spark, oracle.data_dir("sf0.01"), out)
    ids = []
    for part in sorted(f for f in os.listdir(out) if f.startswith("part-")):
        ids += [int(x) for x in open(os.path.join(out, part)).read().split()]
    assert ids == sorted(ids) and len(ids) == links.orphan_pages_job(spark, oracle.data_dir("sf0.01")).count()


def test_read_adjacency_files(spark, scratch):
    folder = _text_files(os.path.join(scratch, "adj"), "a.txt", "1: 2 3 3\r\n2: 3  4\r\n\r\n7:\n7: 1 2: 3\n")
    rows = sorted((r.src, list(r.dsts)) for r in read_adjacency(spark, folder).collect())
    assert rows == [(1, [2, 3, 3]), (2, [3, 4]), (7, []), (7, [1, 2])]
    bad = _text_files(os.path.join(scratch, "bad"), "b.txt", "1: 2\n7: x\n")
    assert read_adjacency(spark, bad, on_malformed="drop").count() == 1
    with pytest.raises(Exception, match="malformed adjacency line"):
        read_adjacency(spark, bad).collect()


def test_indexed_lines_number_across_files_and_splits(spark, scratch):
    folder = os.path.join(scratch, "corpus")
    expected = []
    for i in range(3):
        text = "".join(f"file{i} line {j}\n" for j in range(2000))
        _text_files(folder, f"part-{i}.txt", text)
        expected += [f"file{i} line {j}" for j in range(2000)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = [r.text for r in line_io.read_indexed_lines(spark, folder).orderBy("line_no").collect()]
        nums = [r.line_no for r in line_io.read_indexed_lines(spark, folder).orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected and nums == list(range(len(expected)))


def test_number_rows_is_consecutive(spark):
    df = spark.createDataFrame([(i % 7, f"w{i:04d}") for i in range(1000)], "cnt bigint, word string")
    ranked = number_rows(df.repartition(5), [F.desc("cnt"), F.asc("word")], "position", start=1)
    rows = [(r.position, r.cnt, r.word) for r in ranked.orderBy("position").collect()]
    assert [p for p, _, _ in rows] == list(range(1, 1001))
    assert [(c, w) for _, c, w in rows] == sorted(((c, w) for c, w in df.collect()), key=lambda x: (-x[0], x[1]))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("query", [
    titles.title_count_job, titles.top_titles_job, titles.title_tokens, links.link_count,
    links.popularity_league_job, links.link_graph_summary,
    sampling.sampled_word_count,
])
def test_plans_have_no_python_evaluation(spark, query):
    plan = query(spark, oracle.data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_titles_plan_shape(spark):
    qe = titles.top_titles_job(spark, oracle.data_dir("sf0.001"))._jdf.queryExecution()
    plan = qe.executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan  # the stop list is broadcast
    assert "ReadSchema: struct<text:string>" in plan


def test_link_count_reads_only_needed_columns(spark):
    plan = links.link_count(spark, oracle.data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_positions_with_gaps_and_an_outlying_line_number(spark):
    from lexlink.operators.sampling import line_positions
    keys = [-(2**62), *(k * k + (7 if k % 3 else 0) for k in range(3000)), 2**63 - 1]
    df = spark.createDataFrame([(k,) for k in keys], "line_no bigint").repartition(4)
    got = line_positions(df).withColumn("task", F.spark_partition_id()).collect()
    assert {r.line_no: r.position for r in got} == {k: i for i, k in enumerate(sorted(keys))}
    assert len({r.task for r in got}) > 1  # the outlier leaves the other lines spread out


def test_link_feed_is_hashed_not_sorted(spark):
    plan = links.link_count(spark, oracle.data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_read_lines_splits_lf_cr_and_crlf(spark, scratch):
    folder = _text_files(os.path.join(scratch, "lines"), "t.txt", "a\nb\r\nc\rd")
    assert sorted(r.text for r in line_io.read_lines(spark, folder).collect()) == ["a", "b", "c", "d"]


def _folder_lines(folder):
    rows = []
    for part in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        rows += [line.rstrip("\n") for line in open(os.path.join(folder, part))]
    return rows


def test_league_files_are_ordered_by_count(spark, scratch):
    d = oracle.data_dir("sf0.01")
    out = os.path.join(scratch, "ranks")
    links.run_popularity_league_job(spark, d, out)
    counts = {(r.league, r.page_id): r.cnt for r in links.league_link_count(spark, d).collect()}
    leagues = [f[len("league="):] for f in os.listdir(out) if f.startswith("league=")]
    assert leagues and len(leagues) == len({k[0] for k in counts})
    for league in leagues:
        rows = [tuple(int(x) for x in line.split("\t")) for line in _folder_lines(os.path.join(out, f"league={league}"))]
        keys = [(counts[(league, page)], page) for page, _ in rows]
        assert keys == sorted(keys)
        assert [rank for _, rank in rows] == sorted(rank for _, rank in rows)


def test_sample_files_are_in_position_order(spark, scratch):
    d = oracle.data_dir("sf0.001")
    out = os.path.join(scratch, "samples")
    sampling.run_sampled_top_words_job(spark, d, out)
    expected = {}
    for r in sampling.sampled_top_words_job(spark, d).collect():
        expected.setdefault(r.user_key, []).append((r.position, r.word))
    for user, words in expected.items():
        assert _folder_lines(os.path.join(out, f"user_key={user}")) == [w for _, w in sorted(words)]


@pytest.mark.parametrize("query", [
    sampling.sampled_lines, sampling.sampled_top_words_job, sampling.sampled_vs_full_top_words,
    sampling.sampled_word_count,
])
def test_draws_are_not_sent_to_every_task(spark, scratch, query):
    d = write_tables(spark, scratch,
                     title_lines=([(i, f"Line {i}") for i in range(50)], "line_no bigint, text string"),
                     sample_requests=([(1, "ann"), (2, "bo")], "request_id bigint, user_key string"),
                     stop_words=([("the",)], "word string"))
    plan = query(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [line_no" in plan  # a few users already have many draws


def test_draws_find_their_lines_by_a_shuffle(spark):
    from lexlink.operators.sampling import locate_draws, seeded_draws
    users = spark.createDataFrame([("ann",)], "user_key string")
    positions = spark.range(50).select(F.col("id").alias("position"), (F.col("id") * 3).alias("line_no"))
    located = locate_draws(seeded_draws(users, 50, draws=100), positions)
    assert "SortMergeJoin [position" in located._jdf.queryExecution().executedPlan().toString()
    assert located.count() == 100 and located.where("line_no <> position * 3").isEmpty()


def test_repeated_links_shuffle_links_once(spark, scratch):
    d = write_tables(spark, scratch, link_lines=(
        [(1, "1: 2 3 2"), (2, "1: 2"), (3, "4: 5 5"), (4, "4: 6")], "line_id bigint, line string"))
    table = spark.read.parquet(f"{d}/link_lines.parquet").withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp"))
    table.write.parquet(f"{d}/dated/link_lines.parquet")
    found = links.repeated_links(spark, f"{d}/dated")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(src") == 1
    assert sorted(map(tuple, found.collect())) == [(1, 2, 3, 2), (4, 5, 2, 1)]
