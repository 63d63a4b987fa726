"""The salted join returns exactly the rows of a plain join, hot keys included."""

from __future__ import annotations

import pytest

from amity.operators.skew import hot_keys, salted_join


@pytest.fixture(scope="module")
def frames(spark):
    # Made-up rows: one key holds most of the fact table, one fact key is null,
    # one dimension key is repeated and one has no fact rows.
    fact = ([("hot", i, float(i % 5)) for i in range(3000)]
            + [(f"k{i % 40}", i, 1.0) for i in range(400)] + [(None, 7, 2.0)])
    dim = [("hot", "a"), ("hot", "b"), ("k1", "x"), ("k1", "x"), ("k2", "y"), ("zz", "w")]
    return (spark.createDataFrame(fact, "key string, n long, v double"),
            spark.createDataFrame(dim, "key string, tag string"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is None, "" if v is None else v) for v in row))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_matches_plain_join(frames, how):
    fact, dim = frames
    expected = fact.join(dim, "key", how)
    got = salted_join(fact, dim, "key", how=how, buckets=8)
    assert got.columns == expected.columns
    assert _rows(got) == _rows(expected)


def test_hot_keys_are_the_heavy_ones(frames):
    fact, _ = frames
    assert {r.key for r in hot_keys(fact.select("key"), ["key"], 0.05).collect()} == {"hot"}
