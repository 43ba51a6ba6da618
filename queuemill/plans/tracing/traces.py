"""Jobs that correlate events by trace id and find their root spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from queuemill.functions.bets import extract_bet_id
from queuemill.functions.times import micros_between
from queuemill.functions.traces import is_valid_traceid, parse_traceparent
from queuemill.operators.graphs import BROKEN, connected_components, find_roots
from queuemill.sources.folders import materialize
from queuemill.sources.tables import read_table


def build_trace_summaries(events_df: DataFrame) -> DataFrame:
    """Return counts and duration for each trace with at least two distinct events."""
    start_time = F.min("received_at")
    end_time = F.max("received_at")
    return (
        events_df.filter(is_valid_traceid(col("traceid")))
        .groupBy("traceid")
        .agg(
            count("*").alias("messages"),
            count_distinct("id").alias("events"),
            count_distinct("customerid").alias("customers"),
            count_distinct("source").alias("sources"),
            start_time.alias("first_received_at"),
            micros_between(start_time, end_time).alias("spread_us"),
        )
        .filter(col("events") > 1)
    )


def summarize_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the events caused by each request or settlement run."""
    return build_trace_summaries(read_table(spark, data_dir, "bet_events"))


def find_root_spans(events_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return the root span and service for each trace context whose trace has recorded spans."""
    call_graph_df = spans_df.selectExpr(
        "traceid", "spanid AS node", "parent_spanid AS parent", "service AS label"
    ).distinct()
    context = parse_traceparent(col("traceparent"))
    recorded_traces_df = materialize(spans_df.select("traceid").distinct())
    contexts_df = (
        events_df.select("traceparent")
        .distinct()
        .join(recorded_traces_df, context["traceid"] == col("traceid"), "left_semi")
        .withColumns({"traceid": context["traceid"], "node": context["spanid"]})
    )
    return contexts_df.join(
        find_roots(call_graph_df, ["traceid"]), ["traceid", "node"], "left"
    ).select(
        "traceparent",
        coalesce("status", lit(BROKEN)).alias("status"),
        col("root").alias("root_spanid"),
        col("root_label").alias("root_service"),
        col("depth").cast("int"),
    )


def trace_event_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each event's trace context to the service at the root of its call chain."""
    return find_root_spans(
        read_table(spark, data_dir, "bet_events"),
        read_table(spark, data_dir, "trace_spans"),
    )


def find_connected_bets(events_df: DataFrame) -> DataFrame:
    """Return each bet with the minimum bet id and size of its connected component.

    Two bets are connected if they share a trace.
    """
    traceid = when(is_valid_traceid(col("traceid")), col("traceid")).alias("traceid")
    bet_traces_df = events_df.select(extract_bet_id("id").alias("bet"), traceid).dropna(
        subset="bet"
    )
    bet_traces_df = materialize(bet_traces_df.distinct())
    # Linking every bet in a trace to one hub bet gives the same components as linking all pairs.
    hubs_df = materialize(
        bet_traces_df.dropna().groupBy("traceid").agg(F.min("bet").alias("b"))
    )
    edges_df = bet_traces_df.join(hubs_df, "traceid").selectExpr("bet AS a", "b")
    components_df = materialize(
        connected_components(edges_df).withColumnRenamed("node", "bet")
    )

    agg_exprs = F.min("bet").alias("group_bet"), count("*").alias("group_size")
    groups_df = materialize(components_df.groupBy("component").agg(*agg_exprs))
    bets_df = bet_traces_df.select("bet").distinct()
    return bets_df.join(
        components_df.join(groups_df, "component"), "bet", "left"
    ).select(
        "bet",
        coalesce("group_bet", "bet").alias("group_bet"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def group_linked_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bets linked by bet slips and settlement runs, to assess the impact of a faulty run."""
    return find_connected_bets(read_table(spark, data_dir, "bet_events"))
