"""Deterministic ids, samples and splits, independent of input order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.values import deterministic_uniform
from kerbside.operators.joins import lookup_join
from kerbside.operators.prepare import add_row_id, assign_split, sample_fraction
from kerbside.operators.ranking import top_k_per_group
from kerbside.plans.records import TRIP_COLUMNS, is_complete, pickup_day
from kerbside.sources.tables import read_trips

# Default seed, sampling fraction and train/test split for the end-to-end job.
SEED = 1
SAMPLE_FRACTION = 0.1
SPLIT_FRACTIONS = {"train": 0.7, "test": 0.3}


def trip_split(seed: int = SEED) -> Column:
    """Return ``train`` for 70% of the trips and ``test`` for the rest."""
    return assign_split("trip_id", SPLIT_FRACTIONS, seed)


def number_trips_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row ids from 1, ordered by pickup time (nulls last), then trip id."""
    trips = read_trips(spark, data_dir).select("trip_id", "pickup_datetime")
    order_by = [F.asc_nulls_last("pickup_datetime"), "trip_id"]
    return add_row_id(trips, "row_id", order_by).select("trip_id", "row_id")


def sample_trips(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample each trip with probability ``fraction``."""
    trips = read_trips(spark, data_dir).select(*TRIP_COLUMNS)
    return sample_fraction(trips, "trip_id", fraction, seed)


def split_train_test(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each complete trip to the training or the test set."""
    trips = read_trips(spark, data_dir).filter(is_complete())
    return trips.select("trip_id", trip_split(seed).alias("split"))


def sample_trips_by_day(
    spark: SparkSession, data_dir: str, per_day: int = 100, seed: int = SEED
) -> DataFrame:
    """Sample up to ``per_day`` trips from each day, weighted by the inverse sampling rate."""
    trips = (
        read_trips(spark, data_dir)
        .filter(F.isnotnull("pickup_datetime"))
        .select("trip_id", pickup_day().alias("pickup_day"))
    )
    order_by = [deterministic_uniform("daily sample", seed, "trip_id"), "trip_id"]
    sampled = top_k_per_group(trips, ["pickup_day"], order_by, per_day)
    daily_counts = trips.groupBy("pickup_day").agg(F.count("*").alias("day_trips"))
    weight = F.col("day_trips") / F.least("day_trips", F.lit(per_day))
    return lookup_join(sampled, daily_counts, ["pickup_day"], "inner").select(
        "trip_id", "pickup_day", "day_trips", weight.alias("weight")
    )
