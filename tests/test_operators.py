"""Tests for the general-purpose operators on small DataFrames."""

from __future__ import annotations

import random
import statistics
from itertools import accumulate, pairwise
from math import nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside import settings
from kerbside.operators import joins, prepare, ranking
from kerbside.operators.components import connected_components
from kerbside.operators.outliers import sigma_clip
from kerbside.operators.running import with_running_aggregate
from kerbside.plans import accidents, accidents_sql
from kerbside.workspace import create_local_dataframe
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def many_ranges(configure):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_normalize_columns(spark):
    raw_df = (
        spark.range(1)
        .select(F.lit(1), F.lit(2))
        .toDF("Lpep_dropoff_datetime", "PERSONS KILLED")
    )
    assert prepare.normalize_columns(raw_df).columns == [
        "dropoff_datetime",
        "persons_killed",
    ]
    with pytest.raises(ValueError, match="time"):
        prepare.normalize_columns(raw_df.toDF("tpep_time", "lpep_time"))


def test_conform_schema(spark):
    raw_df = create_local_dataframe(
        spark, [("x", "1.0", 3)], "extra string, killed string, miles int"
    )
    conformed_df = prepare.conform_schema(
        raw_df, StructType.fromDDL("miles double, killed int")
    )
    assert conformed_df.dtypes == [("miles", "double"), ("killed", "int")]
    assert conformed_df.first() == (3.0, 1)
    with pytest.raises(ValueError, match="injured"):
        prepare.conform_schema(raw_df, StructType.fromDDL("injured int"))


def test_add_row_id_assigns_unique_stable_ids_to_duplicate_rows(spark):
    numbered_df = prepare.add_row_id(
        spark.range(100).select(F.lit("same")).repartition(4), "id"
    )
    assert (
        numbered_df.distinct().count()
        == numbered_df.join(numbered_df, "id").count()
        == 100
    )


def test_missing_values(spark):
    rows = [(1.0, "a"), (nan, "b"), (None, "c"), (2.0, None)]
    df = create_local_dataframe(spark, rows, "x double, y string")
    assert prepare.drop_incomplete(df).count() == 1
    assert prepare.drop_incomplete(df, ["x"]).count() == 2
    assert prepare.fill_missing(df).collect() == [
        (1, "a"),
        (99999, "b"),
        (99999, "c"),
        (2, None),
    ]


@pytest.mark.parametrize("key", ["id", None])
def test_train_test_split_is_independent_of_sampling_with_same_seed(spark, key):
    sample_df = prepare.sample_fraction(spark.range(20_000), key, 0.1, seed=1)
    train, test = (
        set(split_df.collect()) for split_df in prepare.train_test_split(sample_df, key)
    )
    assert not train & test
    assert len(train | test) == sample_df.count() == pytest.approx(2_000, abs=200)
    assert len(train) / len(train | test) == pytest.approx(0.7, abs=0.05)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, seed):
        return set(prepare.sample_fraction(df, "id", 0.1, seed).collect())

    df = spark.range(2_000)
    assert (
        collect_sample(df, 1)
        == collect_sample(df.repartition(5), 1)
        != collect_sample(df, 2)
    )


def test_top_k_and_pivot_with_tied_ranks(spark):
    distances = [1, 1, 2, 3, 3, 3, 9]
    rows = [
        (0, 9 - n, miles, None if n == 1 else n) for n, miles in enumerate(distances)
    ]
    events_df = create_local_dataframe(
        spark, rows, "point int, event int, miles int, hurt int"
    )
    assert (
        ranking.top_k_per_group(events_df, ["point"], ["miles", "event"], 5).count()
        == 5
    )
    ranked_df = ranking.top_k_per_group(events_df, ["point"], ["miles"], 5, ties="rank")
    assert sorted(row.rank for row in ranked_df.collect()) == [1, 1, 3, 4, 4, 4]
    pivoted_df = ranking.pivot_by_rank(
        ranked_df, "point", ["hurt"], 5, tie_break="event"
    )
    assert pivoted_df.first() == (0, None, None, 2, 5, None)


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, how):
    configure(settings.MAX_ROWS_PER_TASK, 40)
    keys = [7] * 200 + [None] * 100 + list(range(50))
    facts_df = create_local_dataframe(
        spark, zip(keys, range(len(keys))), "key int, id int"
    )
    lookup_df = create_local_dataframe(
        spark, [(key, -key) for key in [7, *range(30)]], "key int, value int"
    )
    assert_same_rows(
        joins.salted_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_join_supports_schema_with_only_nested_columns(spark, configure):
    configure(settings.MAX_ROWS_PER_TASK, 5)
    facts_df = spark.range(30).selectExpr(
        "struct(id % 3 AS n) AS key", "map(id, 1) AS detail"
    )
    lookup_df = spark.range(2).selectExpr("struct(id AS n) AS key")
    joined_rows = joins.salted_join(facts_df, lookup_df, ["key"], "left_semi").collect()
    assert sorted(n for row in joined_rows for n in row.detail) == [
        n for n in range(30) if n % 3 < 2
    ]


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, configure, many_ranges, hot_key
):
    configure(settings.MAX_ROWS_PER_TASK, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    facts_df = spark.range(2_000).withColumn("key", F.lit(hot_key).cast("int"))
    joined_df = joins.salted_join(
        facts_df, create_local_dataframe(spark, [(7,)], "key int"), ["key"], "left"
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 500
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_sums_carry_across_range_partitions(spark, many_ranges, inclusive):
    group_sizes = {"hot": 300, None: 90, "rare": 2}
    rows = [(key, n) for key, size in group_sizes.items() for n in range(size)]
    df = create_local_dataframe(spark, rows, "key string, n int")
    for row in with_running_aggregate(
        df, ["key"], ["n"], F.sum, "n", "total", inclusive
    ).collect():
        window_values = range(row.n + inclusive)
        assert row.total == (sum(window_values) if window_values else None)


def test_sigma_clip_keeps_values_at_exactly_three_standard_deviations(spark):
    at_threshold = [-3, 3] + [0] * 17
    beyond_threshold = [-3, 3] + [0] * 18
    rows = [
        (band, x)
        for band, values in enumerate([at_threshold, beyond_threshold, [5]])
        for x in values
    ]
    clipped_df = sigma_clip(
        create_local_dataframe(spark, rows, "band int, x long"), "band", 3, "x"
    )
    assert sorted(clipped_df.dropna().collect()) == [(1, -3, 1, 0), (1, 3, 1, 0)]


@pytest.mark.parametrize("task_edges", [100, 10_000])
def test_connected_components_on_long_chains_and_star_graph(
    spark, configure, task_edges
):
    configure(settings.MAX_EDGES_PER_TASK, task_edges)
    nodes = random.Random(1).sample(range(-10_000, 10_000), 406)
    components = [
        nodes[start:end]
        for start, end in pairwise(accumulate([300, 3, 2, 100, 1], initial=0))
    ]
    *chains, (hub, *spokes), (isolated_node,) = components
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges += [(hub, spoke) for spoke in spokes] + [(isolated_node, isolated_node)]
    result_pdf = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    ).toPandas()
    assert set(result_pdf.groupby("component").node.agg(frozenset)) == set(
        map(frozenset, components)
    )


def test_black_spots_connect_dense_areas_before_searching_candidate_edges(
    spark, odd_town, configure
):
    configure(settings.MAX_ROWS_PER_TASK, 20)
    black_spots_df = accidents.accident_black_spots(spark, odd_town)
    assert_matches_sql(black_spots_df, accidents_sql.BLACK_SPOTS, odd_town)
