"""Build and profile the model's feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import month_start
from kerbside.models.boosting import (
    FEATURES,
    INDEXED_FEATURES,
    assemble_features,
    index_categoricals,
)
from kerbside.models.zones import ProjectedArea, fit_centroids, with_zone
from kerbside.operators.prepare import FILL_VALUE, drop_incomplete, fill_missing
from kerbside.operators.quantiles import distribution, quantile
from kerbside.operators.ranking import Ties, slot_column_names
from kerbside.operators.summary import approx_row_count, log_table_summary
from kerbside.operators.temporal import (
    calendar_features,
    calendar_column_names,
    duration_label,
)
from kerbside.plans.enrichment import read_dated_accidents, enrich_trips, slot_columns
from kerbside.plans.records import (
    CASUALTIES,
    NUM_NEIGHBOURS,
    PICKUP,
    ROUTE_COLUMNS,
    TRIP_COLUMNS,
    TRIP_TIMES,
    is_complete,
    is_history,
)
from kerbside.sources.outputs import store
from kerbside.sources.tables import read_trips
from kerbside.workspace import (
    checkpoint,
    new_work_dir,
    create_local_dataframe,
    materialize_as_parquet,
)

DECILES = range(10, 100, 10)
SERVICE_AREA = ProjectedArea(
    (40.4, 41.0), (-74.3, -73.6), miles_per_degree=(69.1, 52.35)
)


def feature_columns(k: int = NUM_NEIGHBOURS, dropoff_time: bool = True) -> list[str]:
    """Return the ordered feature column names (26 by default). ``k=0`` omits the accident slots.

    Dropoff calendar features leak the label and are unknown at pickup, so a model that scores
    in-progress trips should exclude them.
    """
    time_columns = TRIP_TIMES if dropoff_time else TRIP_TIMES[:1]
    calendar_columns = [
        name for column in time_columns for name in calendar_column_names(column)
    ]
    return [*ROUTE_COLUMNS, *slot_columns(k), *calendar_columns]


def add_features(
    trips: DataFrame,
    accidents: DataFrame,
    k: int = NUM_NEIGHBOURS,
    ties: Ties = "id",
    drop_missing: bool = False,
    keep: Sequence[str] = (),
    nearest_id: str | None = None,
) -> DataFrame:
    """Add accident slots, calendar features and the ``label`` to the base trip columns.

    Empty slots and unknown counts are filled with 99999; ``drop_missing`` drops such trips instead.
    ``keep`` lists passthrough columns. ``nearest_id`` names a column for the nearest accident's id.
    """
    handle_missing = drop_incomplete if drop_missing else fill_missing
    payload = (*CASUALTIES, "accident_id") if nearest_id else CASUALTIES
    enriched = enrich_trips(
        trips.select(*TRIP_COLUMNS, *keep), accidents, k, ties, payload=payload
    )
    if nearest_id:
        first_id_column, *other_id_columns = slot_column_names("accident_id", k)
        enriched = enriched.withColumnRenamed(first_id_column, nearest_id).drop(
            *other_id_columns
        )
    return (
        enriched.transform(handle_missing, subset=slot_columns(k))
        .transform(calendar_features, *TRIP_TIMES)
        .transform(duration_label, *TRIP_TIMES)
    )


def build_features(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_NEIGHBOURS,
    where: Column | None = None,
) -> DataFrame:
    """Build features and labels for complete trips, optionally filtered by ``where``."""
    trips = read_trips(spark, data_dir).filter(is_complete())
    filtered_trips = trips if where is None else trips.filter(where)
    return add_features(filtered_trips, read_dated_accidents(spark, data_dir), k)


def load_or_build_features(
    spark: SparkSession,
    data_dir: str,
    features_path: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read the table at ``features_path`` if set, or materialize ``build_features`` as Parquet."""
    if features_path is None:
        return materialize_as_parquet(
            build_features(spark, data_dir, where=where), "features"
        )
    features_df = spark.read.parquet(features_path)
    return features_df if where is None else features_df.filter(where)


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Write the feature table to ``<output_dir>/features`` and log its size and schema."""
    output_dir = output_dir or new_work_dir(spark, "features")
    features_df = store(build_features(spark, data_dir, k), f"{output_dir}/features")
    return log_table_summary("Feature table", features_df)


def approx_prepared_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feature table's row count, skipping the accident join as it preserves counts."""
    return approx_row_count(read_trips(spark, data_dir).filter(is_complete()))


def index_categorical_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the index and trip count per category for features with at most 20 distinct values.

    Each trip's raw and indexed feature vectors are written to ``<output_dir>/vectors``.
    """
    output_dir = output_dir or new_work_dir(spark, "vectors")
    feature_names = feature_columns()
    assembled = assemble_features(
        load_or_build_features(spark, data_dir), feature_names
    )
    if assembled.isEmpty():
        indexed = assembled.withColumn(INDEXED_FEATURES, F.col(FEATURES))
        categorical_indices = []
    else:
        indexer = index_categoricals(assembled)
        indexed = indexer.transform(assembled)
        categorical_indices = sorted(indexer.categoryMaps)
    vectors = store(
        indexed.select("trip_id", FEATURES, INDEXED_FEATURES), f"{output_dir}/vectors"
    )
    return (
        vectors.withColumns(
            {name: vector_to_array(name) for name in (FEATURES, INDEXED_FEATURES)}
        )
        .withColumn("idx", F.explode(F.lit(categorical_indices).cast("array<int>")))
        .groupBy(
            "idx",
            F.get(INDEXED_FEATURES, "idx").cast("int").alias("category_index"),
            F.get(FEATURES, "idx").alias("feature_value"),
        )
        .agg(F.count("*").alias("trip_count"))
        .withColumn("name", F.get(F.lit(feature_names), "idx"))
        .select("idx", "category_index", "name", "feature_value", "trip_count")
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and label correlation per feature, excluding the fill value."""
    feature_names = feature_columns()
    values = _unpivot_columns(
        build_features(spark, data_dir), feature_names, keep=["label"]
    )
    values = values.withColumn("value", F.nullif("value", F.lit(FILL_VALUE)))
    label = F.when(F.isnotnull("value"), F.col("label"))
    has_variance = (F.min("value") < F.max("value")) & (F.min(label) < F.max(label))
    correlation = F.try_divide(
        F.covar_samp("value", label), F.stddev("value") * F.stddev(label)
    )
    stats = values.groupBy("idx").agg(
        F.count("value").alias("value_count"),
        F.count_if(F.isnull("value")).alias("filler_count"),
        F.avg("value").alias("mean_value"),
        F.stddev("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.when(has_variance, correlation).alias("label_correlation"),
    )
    return (
        create_local_dataframe(spark, enumerate(feature_names), "idx int, name string")
        .join(stats, "idx", "left")
        .drop("idx")
        .na.fill(0, ["value_count", "filler_count"])
    )


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly label and feature drift from the training period, on a scale of 0 to 1.

    Values are binned by the exact deciles of the training period. ``drift`` is the total variation
    distance between the monthly and training distributions over those bins.
    """
    columns = [
        "label",
        *(name for name in feature_columns() if not name.endswith("month_of_year")),
    ]
    period_columns = month_start("pickup_datetime").alias(
        "month_start"
    ), is_history().alias("trains")
    features_df = checkpoint(
        build_features(spark, data_dir).select(*period_columns, *columns)
    )
    values = _unpivot_columns(features_df, columns, keep=["month_start", "trains"])
    deciles = {f"p{percent}": quantile("value", percent) for percent in DECILES}
    bin_edges = (
        distribution(values.filter("trains"), ["idx"], "value", DECILES)
        .groupBy("idx")
        .agg(*(edge.alias(name) for name, edge in deciles.items()))
    )
    bin_index = sum((F.col(edge) < F.col("value")).cast("int") for edge in deciles)
    bin_counts = (
        values.join(F.broadcast(bin_edges), "idx", "left")
        .groupBy("idx", "month_start", bin_index.alias("bin"))
        .agg(F.count("*").alias("rows"), F.count_if("trains").alias("training_rows"))
    )

    def sum_over(column: str, *keys: str) -> Column:
        return F.sum(column).over(Window.partitionBy("idx", *keys))

    month_share = F.col("rows") / sum_over("rows", "month_start")
    training_share = F.try_divide(
        sum_over("training_rows", "bin"), sum_over("training_rows")
    )
    # Both distributions sum to 1, so half the L1 distance equals the sum of positive differences.
    positive_diff = (F.col("difference") + F.abs("difference")) / 2
    return (
        bin_counts.repartition("idx")
        .withColumn("difference", month_share - training_share)
        .groupBy("month_start", F.get(F.lit(columns), "idx").alias("name"))
        .agg(F.sum("rows").alias("trip_count"), F.sum(positive_diff).alias("drift"))
    )


def pickup_zones(spark: SparkSession, data_dir: str, zones: int = 20) -> DataFrame:
    """Cluster service area pickups into zones with k-means, as a compact categorical feature."""
    pickups = read_trips(spark, data_dir).filter(SERVICE_AREA.contains(PICKUP))
    centroids = fit_centroids(pickups, PICKUP, SERVICE_AREA, zones)
    return with_zone(pickups, PICKUP, SERVICE_AREA, centroids).select(
        "trip_id", "zone_id", "centre_latitude", "centre_longitude"
    )


def _unpivot_columns(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Unpivot ``columns`` into rows of position ``idx`` and ``value``, retaining ``keep``."""
    return df.select(*keep, F.posexplode(F.array(*columns)).alias("idx", "value"))
