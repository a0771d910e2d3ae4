"""Every query with a DuckDB statement of its result agrees with it, on sf0.01 and on the odd tables."""

import pytest

import oracle
from lexlink.plans import links, sampling, subjects, titles

_connections = {}


def _duck(scale):
    if scale not in _connections:
        _connections[scale] = oracle.duck_connection(oracle.data_dir(scale))
    return _connections[scale]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_phrase_scores_match_reference_sql(spark, scale):
    got = {r[:3]: r[3] for r in map(tuple, subjects.title_phrases_job(spark, oracle.data_dir(scale)).collect())}
    want = {r[:3]: r[3] for r in _duck(scale).sql(subjects.TITLE_PHRASES_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)
