"""Tests for approximate and nondeterministic jobs: error bounds, invariants and holdout accuracy."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from queuemill.plans.betting.reversal_risk import (
    predict_reversals,
    build_settled_bet_features,
)
from queuemill.plans.catalog import expected_sql
from queuemill.plans.consuming.console import consume_print_count
from queuemill.plans.consuming.drills import recover_failed_batch
from queuemill.plans.consuming.limits import (
    consume_capped_batches,
    consume_time_limited,
    log_batch_counts,
)
from queuemill.plans.customers.activity import (
    approx_active_customers,
    approx_heavy_customers,
    estimate_heavy_hitters,
)
from queuemill.plans.customers.segments import (
    UnsettledSegments,
    fit_segments,
    segment_customers,
    with_segment,
)
from queuemill.plans.decoding.bodies import decode_messages
from queuemill.plans.events import HISTORY_END
from queuemill.plans.monitoring.delays import approx_wait_quantiles
from queuemill.plans.monitoring.forecast import (
    forecast_queue_traffic,
    build_weekly_slots,
    with_forecast,
)
from queuemill.plans.quality.repeats import approx_seen_before
from queuemill.sources.tables import read_table
from tests.support import (
    as_multiset,
    make_df,
    query_duckdb,
    run_concurrently,
    collect_rows,
)

parametrize_edge_datasets = pytest.mark.parametrize("data", ["odd", "empty"])
parametrize_all_datasets = pytest.mark.parametrize("data", ["large", "odd", "empty"])


def runs_job(job, **job_kwargs):
    """Parametrize a test with a job whose output on ``data`` is provided by the ``rows`` fixture."""
    return pytest.mark.parametrize(
        "job", [partial(job, **job_kwargs)], ids=[job.__name__]
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_job(test_item):
        params = test_item.callspec.params
        return collect_rows(params["job"](spark, data_dirs[params["data"]]))

    yield from run_concurrently(request, run_job)


@pytest.fixture
def rows(request, results, job, data):
    return results[request.node].result()


def read_main_queue(data_dir: str) -> list[tuple]:
    sql = """SELECT delivery_id, strlen(body) FROM queue_messages
             WHERE virtual_host = '/' AND queue = 'message_queue'"""
    return query_duckdb(data_dir, sql)[1]


@parametrize_edge_datasets
def test_console_consumer_counts_all_messages(spark, data_dirs, data, capsys):
    [summary] = consume_print_count(spark, data_dirs[data]).collect()
    assert summary.messages == len(read_main_queue(data_dirs[data]))
    assert summary.batches == (3 if summary.messages else 0)
    assert (
        summary.largest_batch
        <= summary.messages
        <= summary.batches * summary.largest_batch
    )
    assert summary.rows_shown == 20 * summary.batches
    assert "|customerid" in capsys.readouterr().out


@parametrize_edge_datasets
@runs_job(consume_capped_batches, max_messages=30, slices_per_batch=2)
def test_capped_batches_include_all_messages_within_size_limits(rows, data_dirs, data):
    assert as_multiset(row[:2] for row in rows) == as_multiset(
        read_main_queue(data_dirs[data])
    )
    slice_sizes = Counter((row.batch_id, row.slice_no) for row in rows)
    assert all(
        row.slice_rows == slice_sizes[row.batch_id, row.slice_no] <= 30 for row in rows
    )
    assert all(
        num_slices <= 2
        for num_slices in Counter(batch_id for batch_id, _ in slice_sizes).values()
    )


@parametrize_edge_datasets
@runs_job(consume_time_limited)
def test_time_limited_batches_include_each_message_once(rows, data_dirs, data):
    assert as_multiset(row[:1] for row in rows) == as_multiset(
        row[:1] for row in read_main_queue(data_dirs[data])
    )
    batch_ticks = {(row.batch_id, row.handed_over_at.timestamp() // 2) for row in rows}
    assert (
        len(batch_ticks)
        == len(dict(batch_ticks))
        == len({tick for _, tick in batch_ticks})
    )


@parametrize_edge_datasets
@runs_job(log_batch_counts, max_messages=100, slices_per_batch=1)
def test_batch_log_tracks_remaining_backlog(rows, data_dirs, data):
    backlog = len(read_main_queue(data_dirs[data]))
    for batch_id, entry in enumerate(sorted(rows)):
        backlog -= entry.messages
        assert (entry.batch_id, entry.backlog) == (batch_id, backlog)
    assert backlog == 0


@parametrize_edge_datasets
@runs_job(recover_failed_batch)
def test_only_failed_batch_is_retried(rows, data_dirs, data):
    assert as_multiset(row[:1] for row in rows) == as_multiset(
        row[:1] for row in read_main_queue(data_dirs[data])
    )
    assert all(row.attempt == (2 if row.batch_id == 0 else 1) for row in rows)
    decoded_sql = f"SELECT delivery_id, id, type FROM ({expected_sql(decode_messages)})"
    assert as_multiset(row[:3] for row in rows) <= as_multiset(
        query_duckdb(data_dirs[data], decoded_sql)[1]
    )


@parametrize_all_datasets
@runs_job(approx_active_customers)
def test_active_customer_estimates_are_within_five_percent(rows, data_dirs, data):
    sql = """SELECT received_at::DATE, producttype, customerid FROM bet_events
             WHERE customerid IS NOT NULL"""
    daily_customers = defaultdict(list)
    for day, product, customer in query_duckdb(data_dirs[data], sql)[1]:
        daily_customers[day, product].append(customer)
    assert as_multiset(row[:3] for row in rows) == as_multiset(
        (*key, len(ids)) for key, ids in daily_customers.items()
    )
    for day, product, _, *estimates in rows:
        for window_days, estimate in zip((1, 7), estimates, strict=True):
            window = [
                daily_customers.get((day - dt.timedelta(n), product), [])
                for n in range(window_days)
            ]
            exact_count = len(set().union(*window))
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@parametrize_all_datasets
@runs_job(approx_heavy_customers)
def test_heavy_hitter_estimates_are_within_error_bounds(rows, data_dirs, data):
    sql = "SELECT customerid, count(*) FROM bet_events WHERE customerid IS NOT NULL GROUP BY ALL"
    counts = Counter(dict(query_duckdb(data_dirs[data], sql)[1]))
    total = counts.total()
    assert {row[0] for row in rows} >= {
        customer_id for customer_id, n in counts.items() if n > 0.005 * total
    }
    for customer, estimate, reported_total in rows:
        assert counts[customer] >= 0.004 * total
        assert abs(estimate - counts[customer]) <= 0.001 * total
        assert reported_total == total


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    customer_expr = "CASE WHEN id % 199 = 0 THEN 'above' WHEN id % 251 = 1 THEN 'below' ELSE string(id) END"
    events = spark.range(400_000, numPartitions=8).selectExpr(
        f"{customer_expr} AS customerid"
    )
    [(customer, estimate, total)] = collect_rows(estimate_heavy_hitters(events))
    assert (customer, total) == ("above", 400_000)
    assert abs(estimate - total / 199) <= 0.001 * total


@parametrize_all_datasets
@runs_job(approx_wait_quantiles)
def test_wait_quantile_rank_error_is_within_half_a_percent(rows, data_dirs, data):
    sql = """SELECT virtual_host, queue, list(epoch_us(delivered_at) - epoch_us(enqueued_at))
             FROM queue_messages WHERE enqueued_at IS NOT NULL GROUP BY ALL"""
    waits_by_queue = {
        row[:2]: sorted(row[2]) for row in query_duckdb(data_dirs[data], sql)[1]
    }
    assert as_multiset(row[:2] for row in rows) == as_multiset(waits_by_queue)
    for host, queue, count, *estimates, max_wait in rows:
        waits = waits_by_queue[host, queue]
        assert (count, max_wait) == (len(waits), waits[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert waits[min_rank - 1] <= estimate <= waits[max_rank - 1]


@parametrize_all_datasets
@runs_job(approx_seen_before)
def test_redelivery_detection_has_no_false_negatives(rows, data_dirs, data):
    sql = """SELECT source, id, count(*) FILTER (received_at >= '2025-03-24') AS later,
                    bool_or(received_at < '2025-03-24')
             FROM bet_events WHERE id <> '' GROUP BY ALL HAVING later > 0"""
    expected = {row[:3]: row[3] for row in query_duckdb(data_dirs[data], sql)[1]}
    assert as_multiset(row[:3] for row in rows) == as_multiset(expected)
    confusion_matrix = Counter((expected[row[:3]], row[3]) for row in rows)
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= max(
        5, 0.01 * confusion_matrix[False, False]
    )


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("data", ["large"])
@runs_job(predict_reversals)
def test_reversal_model_beats_per_source_baseline_on_holdout(rows, data_dirs, data):
    sql = """
        WITH steps AS (SELECT *, regexp_extract(id, '^([^-]+)-', 1) AS bet FROM bet_events)
        SELECT DISTINCT ON (bet)
            bet, coalesce(source, '?') AS source, received_at < '2025-03-24' AS training,
            bet IN (SELECT bet FROM steps WHERE type = 'bet.reversed' AND bet <> '') AS label
        FROM steps WHERE type = 'bet.settled' AND bet <> ''
        ORDER BY received_at, steps.source NULLS FIRST"""
    columns, labelled_rows = query_duckdb(data_dirs[data], sql)
    bets = pd.DataFrame(labelled_rows, columns=columns).set_index("bet").sort_index()
    training = bets[bets.training]
    holdout = bets[~bets.training]
    baseline = holdout.source.map(training.groupby("source").label.mean()).fillna(
        training.label.mean()
    )

    scored = pd.DataFrame(row.asDict() for row in rows).set_index("bet").sort_index()
    assert scored.was_reversed.equals(holdout.label)
    assert scored.score.between(0, 1).all()
    assert auc(holdout.label, scored.score) > auc(holdout.label, baseline) + 0.02


def test_bet_features_have_no_label_leakage(spark, data_dirs):
    events = read_table(spark, data_dirs["odd"], "bet_events")
    without_reversals = events.where(~col("type").eqNullSafe("bet.reversed"))
    features = [
        build_settled_bet_features(df).drop("was_reversed")
        for df in (events, without_reversals)
    ]
    assert as_multiset(features[0]) == as_multiset(features[1])


@pytest.mark.parametrize("data", ["medium"])
@runs_job(predict_reversals)
def test_reversal_model_learns_from_small_training_set(rows):
    scored = pd.DataFrame(row.asDict() for row in rows)
    assert auc(scored.was_reversed, scored.score) > 0.6


@pytest.mark.parametrize("data", ["empty"])
@runs_job(predict_reversals)
def test_reversal_model_returns_no_scores_for_empty_input(rows):
    assert rows == []


@pytest.mark.parametrize("data", ["odd"])
@runs_job(predict_reversals, history_end=dt.datetime(2000, 1, 1, tzinfo=dt.UTC))
def test_reversal_model_returns_default_score_without_training_data(rows):
    assert {row.score for row in rows} == {0.5}


def check_segments(customers: pd.DataFrame) -> None:
    customers = customers.sort_values(["mean_stake", "customerid"])
    features = np.c_[
        np.log(customers.bets), np.log(customers.mean_stake), customers.night_share
    ]
    scaled = (features - features.mean(0)) / np.where(
        np.ptp(features, axis=0) > 0, features.std(0), np.inf
    )
    segments = customers.segment.to_numpy()
    assert set(segments) == {0, 1, 2, 3}

    def compute_inertia(clusters):
        return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)

    clusters = [scaled[segments == segment] for segment in range(4)]
    distances = np.array(
        [((scaled - cluster.mean(0)) ** 2).sum(1) for cluster in clusters]
    )
    assert (distances.argmin(0) == segments).mean() >= 0.95
    assert (
        compute_inertia(clusters) <= compute_inertia(np.array_split(scaled, 4)) + 1e-9
    )


@pytest.mark.parametrize("data", ["small", "medium"])
@runs_job(segment_customers)
def test_segments_converge_and_beat_stake_quartile_baseline(rows):
    check_segments(pd.DataFrame(row.asDict() for row in rows))


def test_no_segment_is_empty_when_most_customers_have_identical_features(spark, folder):
    rows = [(f"c{n}", 1, 10.0 + max(0, n - 380), 0.0) for n in range(400)]
    schema = "customerid STRING, bets BIGINT, mean_stake DOUBLE, night_share DOUBLE"
    features = make_df(spark, rows, schema)
    check_segments(with_segment(features, fit_segments(features, folder)).toPandas())
    with pytest.raises(UnsettledSegments):
        fit_segments(features, folder / "hasty", max_steps=1)
    assert not (folder / "hasty").exists()


@parametrize_edge_datasets
@runs_job(segment_customers)
def test_customer_features_match_reference_query(rows, data_dirs, data):
    sql = """
        SELECT customerid, count(*), sum("Transaction".BaseAmount) / count(*),
               count(*) FILTER (hour(first_at) < 6) / count(*)
        FROM (SELECT * EXCLUDE (received_at), min(received_at) AS first_at
              FROM bet_events GROUP BY ALL)
        WHERE type = 'bet.placed' AND customerid IS NOT NULL AND "Transaction".BaseAmount > 0
        GROUP BY ALL"""
    assert as_multiset(row[:4] for row in rows) == as_multiset(
        query_duckdb(data_dirs[data], sql)[1]
    )
    assert all(row[4] in range(4) for row in rows)


@pytest.mark.parametrize("data", ["large", "medium", "odd", "empty"])
@runs_job(forecast_queue_traffic)
def test_forecast_covers_full_week_and_beats_seasonal_naive_baseline(
    rows, data_dirs, data
):
    sql = """SELECT virtual_host, queue, date_trunc('hour', delivered_at::TIMESTAMP), count(*)
             FROM queue_messages GROUP BY ALL"""
    counts = Counter({row[:3]: row[3] for row in query_duckdb(data_dirs[data], sql)[1]})
    start = HISTORY_END.replace(tzinfo=None)
    expected = [
        (*queue, hour, counts[*queue, hour], counts[*queue, hour - dt.timedelta(7)])
        for queue in {key[:2] for key in counts if key[2] < start}
        for hour in (start + dt.timedelta(hours=n) for n in range(168))
    ]
    assert as_multiset(row[:5] for row in rows) == as_multiset(expected)
    assert all(0 <= row[5] < math.inf for row in rows)
    if data in ("large", "medium"):
        actual, last_week, forecast = np.array([row[3:] for row in rows]).T
        assert ((forecast - actual) ** 2).sum() < ((last_week - actual) ** 2).sum()


@pytest.mark.parametrize(
    "odd_history", [[5000, 10], [10, 5000, 10], [0, 10, 10, 5000, 10]]
)
def test_forecast_is_robust_to_historical_spikes(spark, odd_history):
    normal_history = [10] * len(odd_history)
    rows = [
        ("/", "q", slot, odd_history if slot == 30 else normal_history)
        for slot in range(168)
    ]
    slots = make_df(
        spark,
        rows,
        "virtual_host STRING, queue STRING, slot INT, history ARRAY<BIGINT>",
    )
    assert all(8 < row.forecast < 11 for row in with_forecast(slots).collect())


def test_forecast_uses_history_of_any_age(spark):
    def compute_forecast(*weeks_and_hours: tuple[int, int]) -> dict:
        times = [
            HISTORY_END + dt.timedelta(weeks=-w, hours=h) for w, h in weeks_and_hours
        ]
        schema = "virtual_host STRING, queue STRING, delivered_at TIMESTAMP_LTZ"
        messages = make_df(spark, [("/", "q", time) for time in times], schema)
        slots = with_forecast(build_weekly_slots(messages, HISTORY_END))
        return dict(
            collect_rows(slots.where("forecast > 0").select("slot", "forecast"))
        )

    assert compute_forecast((1, 5)) == pytest.approx({5: 1})
    assert compute_forecast((1, 5), (10, 6)) == pytest.approx({5: 0.5, 6: 0.5})


def test_forecast_has_no_lookahead_bias(spark, data_dirs):
    messages = read_table(spark, data_dirs["odd"], "queue_messages")
    history = messages.where(col("delivered_at") < HISTORY_END)
    with_future, without_future = (
        with_forecast(build_weekly_slots(df, HISTORY_END)).drop("actual", "history")
        for df in (messages, history)
    )
    assert {row[:3]: row[3] for row in collect_rows(with_future)} == pytest.approx(
        {row[:3]: row[3] for row in collect_rows(without_future)}
    )
