"""Test distributed operators against plain Python reference implementations on skewed inputs."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, timestamp_micros, when

from queuemill.operators.as_of import as_of_join
from queuemill.operators.batching import assign_batches
from queuemill.operators.bloom import build_filter, probe_filter
from queuemill.operators.graphs import connected_components, find_roots
from queuemill.operators.ranking import (
    medians,
    percentile_rank,
    top_n_per_group,
    values_at_ranks,
)
from queuemill.operators.running import row_numbers, running_max, running_sum
from queuemill.operators.slicing import compute_range_slices
from queuemill.session import overriding
from queuemill.sources.outputs import store_versioned
from tests.support import (
    as_multiset,
    list_data_files,
    make_df,
    physical_plan,
    collect_rows,
)

KEYS = ["hot"] * 6 + [None, None, "", "a", "😀"]
EPOCH = dt.datetime(1970, 1, 1)


def group_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    rng = random.Random(1)
    times = rng.sample(range(-5000, 5000), 3000)
    return [
        (rng.choice(KEYS), t, rng.choice([None, rng.randint(-99, 99)])) for t in times
    ]


def test_running_sum_accumulates_across_slices(spark, series):
    df = make_df(spark, series, "key STRING, t INT, v INT")
    expected = [
        (key, t, v, running_total)
        for key, group in group_by_key(series).items()
        for (t, v), running_total in zip(
            sorted(group),
            itertools.accumulate(v or 0 for _, v in sorted(group)),
            strict=True,
        )
    ]
    assert as_multiset(running_sum(df, ["key"], ["t"], col("v"), "sum")) == as_multiset(
        expected
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_max_propagates_across_all_null_slices(spark, inclusive):
    sparse_col = when(col("id").isin(10, 4000), col("id"))
    result = running_max(spark.range(5000), [], ["id"], sparse_col, "max", inclusive)
    expected = [
        (n, max((value for value in (10, 4000) if value < n + inclusive), default=None))
        for n in range(5000)
    ]
    assert as_multiset(result) == as_multiset(expected)


def test_global_row_numbers_avoid_single_partition(spark):
    numbered = row_numbers(
        spark.range(20_000).selectExpr("id", "-id AS back"), [], ["back"], "n"
    )
    assert "SinglePartition" not in physical_plan(numbered)
    assert numbered.filter("n = 20000 - id").count() == 20_000


def test_slices_split_a_hot_key_evenly(spark):
    df = spark.range(90_000).selectExpr("IF(id % 3 = 0, id, 7) AS key", "id")
    slices = compute_range_slices(df, ["key"], ["id"])
    sizes = [
        size for _, size in collect_rows(slices.assign(df).groupBy("_slice").count())
    ]
    assert len(sizes) == slices.count
    assert max(sizes) < 1.4 * 90_000 / spark.sparkContext.defaultParallelism


def test_as_of_join_picks_latest_version_and_breaks_ties_by_greatest_value(spark):
    rng = random.Random(2)
    times = [None, *range(40)]
    rows = [(rng.choice(KEYS), rng.choice(times)) for _ in range(1500)]
    versions = [(rng.choice(KEYS[5:9]), rng.choice(times), n) for n in range(80)]
    joined = as_of_join(
        make_df(spark, rows, "key STRING, t INT"),
        make_df(spark, versions, "key STRING, since INT, n INT"),
        ["key"],
        "t",
        "since",
        "version",
    )

    def get_version_as_of(key, t):
        candidates = [
            v[1:] for v in versions if None not in (*v, t) and v[0] == key and v[1] <= t
        ]
        return max(candidates, default=(None, None))[1]

    expected = [(key, t, get_version_as_of(key, t)) for key, t in rows]
    assert as_multiset(joined.select("key", "t", "version.n")) == as_multiset(expected)


def test_percentiles_and_weighted_medians_are_exact(spark, series):
    rows = [(key, t // 7, abs(v or 0) % 3 + 1) for key, t, v in series] + [
        ("lone", 5, 1)
    ]
    df = make_df(spark, rows, "key STRING, v INT, weight INT")
    percentiles = (1, 50, 99, 100)
    ranks = {f"p{percent}": percentile_rank(percent) for percent in percentiles}
    groups = {key: sorted(group) for key, group in group_by_key(rows).items()}
    assert as_multiset(values_at_ranks(df, ["key"], "v", ranks)) == as_multiset(
        (
            key,
            *[
                group[math.ceil(len(group) * percent / 100) - 1][0]
                for percent in percentiles
            ],
        )
        for key, group in groups.items()
    )
    assert as_multiset(medians(df, ["key"], "v", "median", "weight")) == as_multiset(
        (key, statistics.median(v for v, weight in group for _ in range(weight)))
        for key, group in groups.items()
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [desc("id")], 2
    )
    assert "row_number(), 2, Partial" in physical_plan(top_df)
    assert as_multiset(top_df) == as_multiset(
        [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)]
    )


@pytest.mark.parametrize(
    "gaps",
    [
        pytest.param([0, 0, 1, 3, 9, 10, 11], id="pauses"),
        pytest.param([0, 1], id="so dense that every block depends on the first"),
    ],
)
def test_assign_batches_matches_sequential_batching_per_key(spark, gaps):
    rng = random.Random(3)
    max_rows = 7
    time_limit_us = 10
    ids = iter(rng.sample(range(1000), 1000))
    arrivals = [
        (key, t, next(ids))
        for key, count in [("hot", 130), (None, 40), ("one more", 21), ("lone", 1)]
        for t in itertools.accumulate(rng.choices(gaps, k=count))
    ]
    expected = []
    for key, group in group_by_key(arrivals).items():
        batches = []
        for t, arrival_id in sorted(group):
            if (
                not batches
                or len(batches[-1]) == max_rows
                or t - batches[-1][0][0] >= time_limit_us
            ):
                batches.append([])
            batches[-1].append((t, arrival_id))
        for batch_no, batch in enumerate(batches, 1):
            opened_at = EPOCH + dt.timedelta(microseconds=batch[0][0])
            expected.append((key, batch_no, opened_at, batch[0][1], len(batch)))

    df = make_df(spark, arrivals, "key STRING, t BIGINT, arrival_id BIGINT")
    arrivals_df = df.withColumn("arrived_at", timestamp_micros("t"))
    assert as_multiset(
        assign_batches(arrivals_df, ["key"], max_rows, time_limit_us, block_rows=20)
    ) == as_multiset(expected)


@pytest.fixture
def small_shares(spark):
    """Yield a session whose tasks process 200 edges per batch, so most chains span several batches."""
    with overriding(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        yield spark


@pytest.mark.parametrize(("last_pass", "least_passes"), [(0, 3), (900, 2), (2000, 1)])
def test_connected_components_of_path_star_and_cycle(
    small_shares, last_pass, least_passes
):
    path = random.Random(4).sample(range(1000), 1000)
    edges = [*itertools.pairwise(path), *[(1000, leaf) for leaf in range(1001, 1500)]]
    edges += [
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2001, 2000),
        (3000, 3000),
        (3001, None),
    ]
    labelled = connected_components(
        make_df(small_shares, edges, "a INT, b INT"), last_pass
    )
    assert labelled.agg(F.max("component.level")).first()[0] + 1 >= least_passes
    components = labelled.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    expected = [(0, 999, 1000), (1000, 1499, 500), (2000, 2002, 3)]
    assert as_multiset(components.drop("component")) == as_multiset(expected)


def test_find_roots_classifies_rooted_broken_and_cyclic_chains(small_shares):
    rooted = [("deep", n, n - 1 if n else None, f"service {n}") for n in range(1500)]
    broken = [("broken", n, n - 1, None) for n in range(1, 500)]
    cyclic = [("wide", n, n - 1 if n else 450, None) for n in range(700)]
    cyclic += [("tight", n, max(n - 1, 0), None) for n in range(300)]
    schema = "tree STRING, node INT, parent INT, label STRING"
    nodes = make_df(small_shares, rooted + broken + cyclic, schema)
    assert as_multiset(find_roots(nodes, ["tree"])) == as_multiset(
        [(tree, n, "rooted", 0, "service 0", n) for tree, n, *_ in rooted]
        + [(tree, n, "broken", None, None, None) for tree, n, *_ in broken]
        + [(tree, n, "loop", None, None, None) for tree, n, *_ in cyclic]
    )


def test_bloom_filter_is_compact_with_no_false_negatives(spark, folder):
    keys = spark.range(100_000).selectExpr(
        "IF(id % 2 = 0, NULL, '') AS source", "string(id) AS id"
    )
    is_member = col("id").cast("int") < 50_000
    bloom_filter = store_versioned(
        build_filter(keys.filter(is_member), keys.columns), folder
    )
    hits = (
        probe_filter(keys, bloom_filter, keys.columns, "hit")
        .groupBy(is_member)
        .agg(count_if("hit"))
    )
    hits = dict(collect_rows(hits))
    assert hits[True] == 50_000
    assert hits[False] < 50_000 * 0.005
    assert (
        sum(file.stat().st_size for file in list_data_files(folder.path)) < 50_000 * 3
    )
