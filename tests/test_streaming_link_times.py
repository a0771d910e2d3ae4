"""Streams over late and repeated lines end where the batch answer is, whatever the order and the batches."""

import os
from datetime import datetime, timezone

import numpy as np
import pytest

import oracle
from lexlink.streaming import link_times as S

START = datetime(2024, 5, 1, tzinfo=timezone.utc)
QUERIES = [(S.hourly_link_counts_stream, S.HOURLY_LINK_COUNTS_SQL), (S.answered_links_stream, S.ANSWERED_LINKS_SQL),
           (S.silent_pages_stream, S.SILENT_PAGES_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[fn.__name__ for fn, _ in QUERIES])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = oracle.data_dir(scale)
    got, want = oracle.spark_rows(query(spark, folder)), oracle.duck_rows(oracle.duck_connection(folder), sql)
    assert got == want and want, oracle.diff(got, want)


RESUMED = [
           (lambda stream, state_dir: [S.start_silent_pages(stream, state_dir)], S.silent_pages_table, S.SILENT_PAGES_SQL)]


def _hours(moment):
    return (moment.astimezone(timezone.utc) - START).total_seconds() / 3600


def test_pages_watched_together_have_the_silences_of_each(spark):
    draw = np.random.default_rng(5)
    fetches = np.column_stack([draw.integers(-20, 20, 400), draw.integers(0, 100 * S.SILENCE // 7, 400)])
    points = np.empty((0, 3), dtype=np.int64)
    for some in np.array_split(fetches, 23):
        points = S._add_fetches(points, some)
    now = int(fetches[:, 1].max())
    want = set()
    for page in set(fetches[:, 0].tolist()):
        times = sorted(set(fetches[fetches[:, 0] == page, 1].tolist()))
        want |= {(page, at) for at, then in zip(times, [*times[1:], now]) if then - at >= S.SILENCE}
    assert {tuple(p) for p in points[S._silent(points, now // 1000), :2].tolist()} == want and len(want) > 40
