"""Individual steps of the trip duration pipeline, each runnable on its own over full tables.

They expose intermediate results and serve as a minimal example of each operator.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.geo import has_finite_coordinates
from kerbside.models import boosting
from kerbside.models.errors import evaluate_rmse
from kerbside.operators import (
    joins,
    prepare,
    proximity,
    ranking,
    spatial,
    summary,
    temporal,
)
from kerbside.plans.baselines import read_labelled_trips, fit_baselines
from kerbside.plans.enrichment import (
    read_dated_accidents,
    enrich_trips_with_accidents,
    nearest_accidents,
    match_on_pickup_day,
)
from kerbside.plans.features import (
    feature_columns,
    build_features,
    load_or_build_features,
)
from kerbside.plans.records import (
    CASUALTIES,
    DISTANCE_COLUMN,
    DROPOFF,
    INJURED,
    KILLED,
    NUM_NEIGHBOURS,
    PICKUP,
    ACCIDENT_SITE,
    TRIP_COLUMNS,
    TRIP_TIMES,
    is_history,
)
from kerbside.plans.sampling import trip_split
from kerbside.plans.training import fit_on_random_split
from kerbside.sources import outputs
from kerbside.sources.schemas import ACCIDENT_FILE_SCHEMA
from kerbside.sources.tables import read_accidents, read_trips
from kerbside.workspace import new_work_dir, create_local_dataframe


def trip_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema and row count of the trips table."""
    return summary.summarize_table(read_trips(spark, data_dir))


def estimated_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count from the Parquet footers, without scanning any column."""
    return summary.approx_row_count(read_trips(spark, data_dir))


def daily_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct trips per dropoff day."""
    return summary.daily_volume(
        read_trips(spark, data_dir), "dropoff_datetime", "trip_id"
    )


def latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently received trips."""
    order_by = [F.desc("received_at"), "trip_id"]
    return prepare.preview(read_trips(spark, data_dir), TRIP_COLUMNS, 5, order_by)


def typed_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform accidents to the column order and types of the accident file schema."""
    accidents = read_accidents(spark, data_dir).withColumnsRenamed(
        {"accident_date": "date", "accident_time": "time"}
    )
    return prepare.conform_schema(accidents, ACCIDENT_FILE_SCHEMA, keep=["accident_id"])


def accident_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident's date string and its parsed timestamp at midnight."""
    dates = read_accidents(spark, data_dir).select("accident_id", "accident_date")
    return temporal.parse_event_date(dates, "accident_date", "accident_timestamp")


def numbered_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign accidents row ids from 1 in the order they were received."""
    accidents = read_accidents(spark, data_dir).select("accident_id", "received_at")
    return prepare.add_row_id(accidents, "row_id", ["received_at", "accident_id"])


def sampled_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the accidents."""
    return prepare.sample_fraction(read_accidents(spark, data_dir), "accident_id")


def located_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accidents with finite coordinates, as required by the nearest-neighbour search."""
    return spatial.filter_finite_coordinates(
        read_accidents(spark, data_dir), ACCIDENT_SITE
    )


def worst_accidents_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five accidents per day by deaths, then injuries."""
    accidents = read_dated_accidents(spark, data_dir).filter(
        F.isnotnull("accident_day")
    )
    order_by = [F.desc(KILLED), F.desc(INJURED), "accident_id"]
    top_accidents = ranking.top_k_per_group(accidents, ["accident_day"], order_by, 5)
    return top_accidents.select("accident_day", "rank", "accident_id", *CASUALTIES)


def accident_day_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each accident to its day's pickup counts, in total and with finite coordinates."""
    return joins.same_day_join(
        read_dated_accidents(spark, data_dir).select("accident_id", "accident_day"),
        read_trips(spark, data_dir),
        "accident_day",
        "pickup_datetime",
        F.count("*").alias("trip_count"),
        F.count_if(has_finite_coordinates(PICKUP)).alias("located_trips"),
    )


def trip_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each trip's pickup day, the join key to accidents."""
    trips = read_trips(spark, data_dir).select("trip_id", "pickup_datetime")
    return temporal.add_day_key(trips, "pickup_datetime", "pickup_day")


def trip_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the weekday, hour and month of each trip's pickup and dropoff."""
    return temporal.calendar_features(_read_trip_times(spark, data_dir), *TRIP_TIMES)


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's duration in seconds, which is the model's label."""
    return temporal.duration_label(_read_trip_times(spark, data_dir), *TRIP_TIMES)


def straight_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance in miles from each trip's pickup to its dropoff."""
    trips = spatial.add_distance(
        read_trips(spark, data_dir), PICKUP, DROPOFF, "straight_miles"
    )
    return trips.select("trip_id", "straight_miles")


def dropoff_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five pickup-day accidents nearest to each trip's dropoff, one per row."""
    trips = read_trips(spark, data_dir).select("trip_id", "pickup_datetime", *DROPOFF)
    accidents = read_dated_accidents(spark, data_dir)
    neighbours = proximity.nearest_events(
        trips, accidents, match_on_pickup_day(DROPOFF), ["accident_id"]
    )
    return neighbours.select("trip_id", "rank", "accident_id", "miles")


def dropoff_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every trip with columns for the five pickup-day accidents nearest to its dropoff."""
    return proximity.enrich_with_nearest(
        read_trips(spark, data_dir).select("trip_id", "pickup_datetime", *DROPOFF),
        read_dated_accidents(spark, data_dir),
        match_on_pickup_day(DROPOFF),
        order_by=["accident_id"],
        payload=CASUALTIES,
        distance="dropoff_to_accident",
    ).drop("pickup_datetime", *DROPOFF)


def neighbours_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each trip's five nearest accidents by deaths, then injuries. Ties share a rank."""
    neighbours = nearest_accidents(spark, data_dir).select(
        "trip_id", "accident_id", *CASUALTIES
    )
    order_by = [F.desc(KILLED), F.desc(INJURED)]
    return ranking.rank_within(
        neighbours, ["trip_id"], order_by, "rank", "severity_rank"
    )


def neighbour_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name of the distance feature column for each trip and neighbouring accident."""
    labelled = ranking.add_rank_label(
        nearest_accidents(spark, data_dir), DISTANCE_COLUMN, "distance_rank"
    )
    return labelled.select("trip_id", "accident_id", "slot")


def pivoted_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the nearest accidents into one row per trip, omitting trips that have none."""
    neighbours = nearest_accidents(spark, data_dir)
    value_columns = [DISTANCE_COLUMN, *CASUALTIES]
    return ranking.pivot_by_rank(
        neighbours, "trip_id", value_columns, NUM_NEIGHBOURS, "distance_rank"
    )


def trips_with_pivoted_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the full trips table to ``pivoted_neighbours``."""
    neighbour_features = pivoted_neighbours(spark, data_dir)
    return joins.attach_features(
        read_trips(spark, data_dir), neighbour_features, "trip_id"
    )


def fully_enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched trips with no missing values, including in the neighbour columns."""
    return prepare.drop_incomplete(enrich_trips_with_accidents(spark, data_dir))


def filled_enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all enriched trips, with missing numeric values filled with 99999."""
    return prepare.fill_missing(enrich_trips_with_accidents(spark, data_dir))


def split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and train/test assignment of each complete trip."""
    trips = read_labelled_trips(spark, data_dir).select("trip_id", "label")
    train, test = prepare.train_test_split(trips, "trip_id")
    return train.withColumn("split", F.lit("train")).union(
        test.withColumn("split", F.lit("test"))
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each complete trip's feature vector into one row per element."""
    assembled = boosting.assemble_features(
        build_features(spark, data_dir), feature_columns()
    )
    entries = F.posexplode(vector_to_array(boosting.FEATURES)).alias(
        "idx", "feature_value"
    )
    return assembled.select("trip_id", entries)


def categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the features whose cardinality is low enough to treat them as categorical."""
    names = feature_columns()
    assembled = boosting.assemble_features(
        load_or_build_features(spark, data_dir), names
    )
    category_maps = (
        {}
        if assembled.isEmpty()
        else boosting.index_categoricals(assembled).categoryMaps
    )
    rows = [(idx, name, idx in category_maps) for idx, name in enumerate(names)]
    return create_local_dataframe(
        spark, rows, "idx int, name string, is_categorical boolean"
    )


def fitted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight, depth and node count of each boosted tree fitted to the training set."""
    train = load_or_build_features(spark, data_dir, where=trip_split() == "train")
    ensemble = boosting.fit_model(train, feature_columns()).stages[-1]
    rows = [
        (number, weight, tree.depth, tree.numNodes)
        for number, (tree, weight) in enumerate(
            zip(ensemble.trees, ensemble.treeWeights), start=1
        )
    ]
    return create_local_dataframe(
        spark, rows, "tree int, weight double, depth int, nodes int"
    )


def fitted_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's predictions on the training set."""
    train = load_or_build_features(spark, data_dir, where=trip_split() == "train")
    model = boosting.fit_model(train, feature_columns())
    return boosting.predict(model, train).select("trip_id", "label", "prediction")


def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's predictions on the held-out test set."""
    model, features = fit_on_random_split(spark, data_dir)
    test = features.filter(F.col("split") == "test")
    return boosting.predict(model, test).select("trip_id", "label", "prediction")


def reloaded_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's prediction before and after saving and reloading the model."""
    model, features = fit_on_random_split(spark, data_dir)
    path = outputs.save_model(model, new_work_dir(spark, "models"), outputs.Run())
    scored = boosting.predict(model, features).withColumnRenamed(
        "prediction", "fitted_prediction"
    )
    rescored = boosting.predict(outputs.load_model(path), scored)
    return rescored.select("trip_id", "fitted_prediction", "prediction")


def written_pace_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pace baseline's test-period predictions to CSV and read them back."""
    output_dir = new_work_dir(spark, "predictions")
    keys = ["trip_id"]
    path = outputs.write_predictions(
        _predict_with_pace_baseline(spark, data_dir), output_dir, outputs.Run(), keys
    )
    return outputs.read_predictions(spark, path, keys)


def pace_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the pace baseline over the test period."""
    return evaluate_rmse(_predict_with_pace_baseline(spark, data_dir))


def _predict_with_pace_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_labelled_trips(spark, data_dir)
    pace_prediction = fit_baselines(trips.filter(is_history()))["pace"]
    return trips.filter(~is_history()).withColumn("prediction", pace_prediction)


def _read_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, data_dir).select("trip_id", *TRIP_TIMES)
