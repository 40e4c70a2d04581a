"""Models that predict arrival delay, remaining flight time and airliner status.

Each job trains on the older part of the history, publishes its model, and scores the newer part with the
published model, so the result reflects performance on held-out data.
"""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import distance_km, point_from_prefix
from skyledger.functions.text import literal_list_sql
from skyledger.functions.times import minutes_between
from skyledger.operators.flights import IS_COMPLETED, get_flights_with_routes
from skyledger.operators.joins import union_by_name
from skyledger.operators.ordered import slice_by_time, with_running_aggregates
from skyledger.operators.positions import (
    IS_VALID,
    POSITION_KEY,
    get_reference_time,
    get_deduplicated_positions,
)
from skyledger.operators.rules import get_table_checks, passes_checks_sql
from skyledger.operators.tracks import get_flight_positions
from skyledger.schema import AIRBORNE_STATUSES, AIRLINER_STATUSES, IN_FLIGHT
from skyledger.session import materialize
from skyledger.sources.database import Database
from skyledger.sources.models import load_model, train_model
from skyledger.sources.warehouse import Folder, Source, Warehouse

_TYPICAL_KM_PER_MINUTE = 9
_TOP_KM_PER_MINUTE = 17
_FLYING_VELOCITY = 350

# Imputed for missing readings. It is lower than any real value, so a decision tree can split it into its own branch.
_MISSING_VALUE_SENTINEL = -1e6


def _with_robust_weight(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add a ``weight`` column that limits the influence of outliers on a least-squares fit without dropping rows.

    Each column's distance from its median is scaled by its 5th-95th percentile range. A row whose largest scaled
    distance is d > 1 gets weight 1 / d squared, so it has no more influence than a row at distance 1.
    """
    quantiles = df.selectExpr(
        *(f"percentile(rint({name}), array(0.05, 0.5, 0.95))" for name in columns)
    ).first()
    scaled_distances = (
        F.abs(F.col(name) - median) / max(high - low, 1)
        for name, (low, median, high) in zip(
            columns, (values or (0, 0, 0) for values in quantiles)
        )
    )
    return df.withColumn("weight", F.greatest(F.lit(1.0), *scaled_distances) ** -2)


def _round_prediction(minutes_expr: str) -> Column:
    """Round a prediction to two decimals to remove floating-point noise caused by summation order during training."""
    return F.expr(f"rint({minutes_expr} * 100) / 100 AS predicted_minutes")


def _split_train_test_flights(db: Database, test_days: int) -> DataFrame:
    """Flag completed flights as train (``is_past``, arrived before the cutoff) or test (due to depart from then on)."""
    flights = get_flights_with_routes(db).where(IS_COMPLETED)
    latest_departure = (
        db.flight.where(IS_COMPLETED).agg(F.max("scheduled_departure_time")).scalar()
    )
    return flights.withColumns(
        {
            "cutoff": latest_departure - F.expr(f"INTERVAL {test_days} DAYS"),
            "planned_minutes": minutes_between(
                "scheduled_departure_time", "scheduled_arrival_time"
            ),
            "route_km": distance_km(
                point_from_prefix("origin_"), point_from_prefix("destination_")
            ),
        }
    ).selectExpr(
        "*",
        "actual_arrival_time < cutoff AS is_past",
        "scheduled_departure_time >= cutoff AS is_held_out",
    )


def predict_arrival_delay(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    test_days: int = 14,
) -> DataFrame:
    """Return the arrival delay predicted at takeoff and the actual delay for flights in the last ``test_days`` days.

    The departure delay is known at takeoff, so a ridge regression models only the minutes lost or recovered en route,
    using the scheduled duration, route distance, airports and airliner model.
    """
    warehouse = Warehouse(spark, output, source)
    db = warehouse.db
    airliner_models = db.airliner.selectExpr(
        "airliner_id", "model" if "model" in db.airliner.columns else "'' AS model"
    )
    numeric_columns = ["planned_minutes", "route_km"]
    categorical_columns = ["origin_id", "destination_id", "model"]
    flights = materialize(
        _split_train_test_flights(db, test_days)
        .join(airliner_models, "airliner_id", "left")
        .withColumns(
            {
                "route_km": F.expr(
                    f"coalesce(route_km, planned_minutes * {_TYPICAL_KM_PER_MINUTE})"
                ),
                "departure_delay": minutes_between(
                    "scheduled_departure_time", "actual_departure_time"
                ),
                "delay_minutes": minutes_between(
                    "scheduled_arrival_time", "actual_arrival_time"
                ),
            }
        )
        .select(
            "flight_id",
            "is_past",
            "is_held_out",
            "departure_delay",
            "delay_minutes",
            *numeric_columns,
            *categorical_columns,
        )
    )
    stages = [
        FeatureHasher(
            inputCols=numeric_columns + categorical_columns,
            categoricalCols=categorical_columns,
            numFeatures=512,
            outputCol="features",
        ),
        LinearRegression(
            weightCol="weight", solver="normal", regParam=0.1, standardization=False
        ),
    ]
    train_df = flights.where("is_past").selectExpr(
        "*", "delay_minutes - departure_delay AS label"
    )
    train_model(
        warehouse,
        "arrival_delay",
        stages,
        _with_robust_weight(train_df, [*numeric_columns, "label"]),
    )
    predictions = load_model(warehouse, "arrival_delay").transform(
        flights.where("is_held_out")
    )
    return predictions.select(
        "flight_id",
        "delay_minutes",
        _round_prediction("coalesce(departure_delay + prediction, 0)"),
    )


def predict_time_to_arrival(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    test_days: int = 14,
) -> DataFrame:
    """Return predicted and actual minutes to arrival per airborne position for flights in the last ``test_days`` days.

    Fits a linear regression on remaining distance, height, speed and remaining planned flight time. A position too far
    from the destination for the whole flight to cover is treated as erroneous and uses a schedule-based distance.
    """
    warehouse = Warehouse(spark, output, source)
    db = warehouse.db
    flights = _split_train_test_flights(db, test_days).where(
        "destination_id IS NOT NULL AND (is_past OR is_held_out)"
    )
    max_distance_expr = (
        f"greatest(planned_minutes * {_TOP_KM_PER_MINUTE}, 1.5 * route_km)"
    )
    distance_expr = f"IF(measured_km <= {max_distance_expr}, measured_km, planned_left * {_TYPICAL_KM_PER_MINUTE})"
    feature_exprs = {
        "planned_left": "planned_left",
        "km": distance_expr,
        "root_km": f"sqrt({distance_expr})",
        "height": "coalesce(double(altitude) - destination_altitude, 0)",
        "lacks_height": "double(altitude IS NULL)",
        "speed": "double(velocity)",
    }
    planned_minutes_left = F.col("planned_minutes") - minutes_between(
        "actual_departure_time", "time"
    )
    features_df = materialize(
        get_flight_positions(flights, get_deduplicated_positions(db))
        .where(f"status IN {literal_list_sql(AIRBORNE_STATUSES)}")
        .withColumns(
            {
                "minutes_left": minutes_between("time", "actual_arrival_time"),
                "measured_km": distance_km(
                    point_from_prefix(), point_from_prefix("destination_")
                ),
                "planned_left": F.greatest(planned_minutes_left, F.lit(0)),
            }
        )
        .selectExpr(
            "flight_id",
            "time",
            "minutes_left",
            "is_past",
            "is_held_out",
            *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
        )
    )
    stages = [
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
        LinearRegression(
            labelCol="minutes_left", weightCol="weight", solver="normal", regParam=0.001
        ),
    ]
    train_df = _with_robust_weight(
        features_df.where("is_past"), [*feature_exprs, "minutes_left"]
    )
    train_model(warehouse, "time_to_arrival", stages, train_df)
    predictions = load_model(warehouse, "time_to_arrival").transform(
        features_df.where("is_held_out")
    )
    return predictions.select(
        "flight_id",
        "time",
        "minutes_left",
        _round_prediction("greatest(prediction, 0)"),
    )


def predict_position_status(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    test_hours: int = 24,
) -> DataFrame:
    """Predict the status of positions in the last ``test_hours`` hours and of reports without a valid status.

    Trains a decision tree on speed, altitude, pitch and the time since the airliner last flew. That last feature
    distinguishes between the statuses of a parked airliner.
    """
    warehouse = Warehouse(spark, output, source)
    db = warehouse.db
    motion_columns = ["report_id", *POSITION_KEY, "velocity", "altitude", "pitch"]
    is_valid_except_status = passes_checks_sql(
        [
            check
            for check in get_table_checks("airliner_position")
            if check.column != "status"
        ]
    )
    unlabelled = (
        db.airliner_position.where(f"{is_valid_except_status} AND NOT ({IS_VALID})")
        .select(motion_columns)
        .distinct()
    )
    reports = union_by_name(
        [get_deduplicated_positions(db).select(*motion_columns, "status"), unlabelled]
    )
    reports = reports.selectExpr(
        "*", f"IF(velocity > {_FLYING_VELOCITY}, time, NULL) AS last_flown"
    )
    feature_columns = ["velocity", "altitude", "pitch", "minutes_on_ground"]
    statuses_expr = f"array{literal_list_sql(AIRLINER_STATUSES)}"
    features_df = materialize(
        with_running_aggregates(
            slice_by_time(reports),
            ["airliner_id"],
            ["time", "report_id"],
            last_flown=F.max,
        )
        .withColumns(
            {
                "minutes_on_ground": minutes_between("last_flown", "time"),
                "now": get_reference_time(db),
            }
        )
        .selectExpr(
            "report_id",
            "status AS reported_status",
            f"(status IS NOT NULL AND time + INTERVAL {test_hours} HOURS <= now) AS is_past",
            *(
                f"IF(abs(double({name})) < {-_MISSING_VALUE_SENTINEL}, double({name}), {_MISSING_VALUE_SENTINEL}) AS {name}"
                for name in feature_columns
            ),
        )
    )
    label = F.expr(f"double(array_position({statuses_expr}, reported_status) - 1)")
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(AIRLINER_STATUSES)}}
    train_df = features_df.where("is_past").select(
        *feature_columns, label.alias("label", metadata=label_metadata)
    )
    stages = [
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        DecisionTreeClassifier(maxDepth=8, maxBins=128, minInstancesPerNode=5, seed=0),
    ]
    train_model(warehouse, "position_status", stages, train_df)
    predictions = load_model(warehouse, "position_status").transform(
        features_df.where("NOT is_past")
    )
    predicted_status_expr = f"coalesce(get({statuses_expr}, int(prediction)), '{IN_FLIGHT}') AS predicted_status"
    return predictions.selectExpr("report_id", "reported_status", predicted_status_expr)
