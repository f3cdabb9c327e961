"""Learned views of the fleet: physical stop positions and trip-duration predictions."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbwise.functions.columns import EARTH_RADIUS_M, finite
from crumbwise.workspace import cut_lineage

# Side of a clustering cell in degrees, about 20 m of latitude.
STOP_CELL_DEGREES = 0.0002
# Stationary readings a cell needs to count as dense.
STOP_MIN_READINGS = 5
# Fraction of trips held out to measure the duration model.
HOLDOUT_FRACTION = 0.2


def _neighbour_offsets():
    return F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
                     for a in (-1, 0, 1) for b in (-1, 0, 1)])


def stop_position_clusters(readings: DataFrame, cell: float = STOP_CELL_DEGREES,
                           min_readings: int = STOP_MIN_READINGS) -> DataFrame:
    """Cluster stationary readings into physical stop positions.

    Readings with speed 0 and a position are counted per small grid cell
    (map-side partial aggregation, so a busy stop costs one row per task).
    Cells with at least ``min_readings`` readings are dense; dense cells
    that touch, diagonals included, form one cluster, found by propagating
    the smallest cell id to neighbours until nothing changes. Each round is
    a join over the dense cells only and is checkpointed to cut lineage.
    """
    pts = readings.filter((F.col("speed") == 0) & F.col("latitude").isNotNull()
                          & F.col("longitude").isNotNull())
    pts = pts.withColumn("cy", F.floor(F.col("latitude") / cell).cast("long")).withColumn(
        "cx", F.floor(F.col("longitude") / cell).cast("long"))
    cells = pts.groupBy("cy", "cx").agg(F.count("*").alias("readings"))
    dense = cells.filter(F.col("readings") >= min_readings).withColumn(
        "cell_id", F.col("cy") * F.lit(1 << 32) + F.col("cx"))
    dense = cut_lineage(dense)

    # Directed edges from each dense cell to its dense neighbours (and itself).
    nb = dense.select("cy", "cx", "cell_id", F.explode(_neighbour_offsets()).alias("o")).select(
        "cell_id", (F.col("cy") + F.col("o.a")).alias("ny"), (F.col("cx") + F.col("o.b")).alias("nx"))
    edges = nb.join(dense.select(F.col("cy").alias("ny"), F.col("cx").alias("nx"),
                                 F.col("cell_id").alias("nbr")), ["ny", "nx"]).select(
        "cell_id", "nbr")
    edges = cut_lineage(edges)

    labels = dense.select("cell_id", F.col("cell_id").alias("label"))
    while True:
        proposed = edges.join(labels.withColumnRenamed("cell_id", "nbr"), "nbr").groupBy(
            "cell_id").agg(F.min("label").alias("new"))
        joined = labels.join(proposed, "cell_id").select(
            "cell_id", "label", F.least("label", "new").alias("new"))
        joined = cut_lineage(joined)
        if joined.filter(F.col("new") < F.col("label")).isEmpty():
            break
        labels = joined.select("cell_id", F.col("new").alias("label"))

    cell_labels = dense.join(labels, "cell_id").select("cy", "cx", "cell_id", "label")
    members = pts.join(cell_labels, ["cy", "cx"])
    return members.groupBy(F.col("label").alias("cluster_id")).agg(
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count("*").alias("readings"),
        F.countDistinct("cell_id").alias("cells"),
        F.countDistinct("vehicle_id").alias("vehicles"),
        F.countDistinct("trip_id").alias("trips"),
    )


# Ridge penalties the duration model chooses from by cross-validation.
REG_PARAMS = [0.01, 0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0]


def travel_time_model(trips: DataFrame, holdout: float = HOLDOUT_FRACTION,
                      reg_params: list[float] | None = None) -> DataFrame:
    """Fit trip duration on route, direction, service type and start hour; predict every trip.

    Input columns: ``trip_id``, ``route_id``, ``direction``, ``service_key``,
    ``first_tstamp``, ``duration_seconds``. A stable hash of the trip id
    holds out ``holdout`` of the trips; the model (one-hot features, ridge
    linear regression, fitted in Spark) sees only the rest and picks its
    penalty by 3-fold cross-validation there, so features that carry no
    signal shrink toward the mean duration. Returns each trip with
    ``start_hour``, ``split`` and ``predicted_seconds``.
    """
    data = trips.filter(F.col("route_id").isNotNull() & F.col("direction").isNotNull()
                        & F.col("service_key").isNotNull()
                        & F.col("duration_seconds").isNotNull()).select(
        "trip_id", "route_id", "direction", "service_key",
        F.hour("first_tstamp").alias("start_hour"),
        F.col("duration_seconds").cast("double").alias("duration_seconds"))
    bucket = F.pmod(F.xxhash64("trip_id"), F.lit(1000))
    # Every fit reads the trips several times; stored, they are not derived from the readings each time.
    data = cut_lineage(data.withColumn("split", F.when(bucket < int(holdout * 1000), "test").otherwise("train")))
    cats = ["route_id", "direction", "service_key", "start_hour"]
    encoded = Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_v" for c in cats], outputCol="features")])
    # Encoded once for all penalties: a value that a fold lacks gets no weight there either way.
    data = encoded.fit(data.filter(F.col("split") == "train")).transform(data)
    lr = LinearRegression(featuresCol="features", labelCol="duration_seconds",
                          predictionCol="predicted_seconds", elasticNetParam=0.0)
    grid = ParamGridBuilder().addGrid(lr.regParam, reg_params or REG_PARAMS).build()
    rmse = RegressionEvaluator(labelCol="duration_seconds", predictionCol="predicted_seconds",
                               metricName="rmse")
    search = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=rmse, numFolds=3, seed=7)
    model = search.fit(data.filter(F.col("split") == "train")).bestModel
    return model.transform(data).select(
        "trip_id", "route_id", "direction", "service_key", "start_hour",
        F.col("duration_seconds").cast("bigint").alias("duration_seconds"),
        "predicted_seconds", "split")


# Held-out parts of the trips that the duration model is judged on, one after the other.
SPLITS = 5


def duration_model_metrics(trips: DataFrame, splits: int = SPLITS) -> DataFrame:
    """Held-out error of a duration model and of the training mean, per split.

    Split ``k`` holds out the trips whose id leaves ``k`` modulo ``splits``.
    The model is a ridge regression on route, direction, service type, start
    hour, and route with start hour. Missing values are a category of their
    own; values unseen in training count as none of the known. A split
    without training trips has no errors.
    """
    cats = ["route_id", "direction", "service_key", "start_hour"]
    known = trips.where("start_time is not null and end_time is not null").withColumn(
        "start_hour", F.floor(F.col("start_time") / 3600))
    data = cut_lineage(known.select(
        F.pmod("trip_id", F.lit(splits)).cast("int").alias("split"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(c) for c in cats],
        (F.col("end_time") - F.col("start_time")).cast("double").alias("seconds"))
        .withColumn("route_hour", F.concat_ws("/", "route_id", "start_hour")))
    cats = [*cats, "route_hour"]
    model = Pipeline(stages=[
        StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_v" for c in cats], outputCol="features"),
        LinearRegression(labelCol="seconds", predictionCol="predicted", regParam=1.0)])
    sizes = {r.split: r["count"] for r in data.groupBy("split").count().collect()}
    out = data.sparkSession.createDataFrame(
        [], "split int, train_trips bigint, test_trips bigint, rmse double, baseline_rmse double")
    for k, held_out in sorted(sizes.items()):
        train, test = data.where(F.col("split") != k), data.where(F.col("split") == k)
        mean = train.agg(F.avg("seconds")).first()[0]
        judged = model.fit(train).transform(test) if mean is not None else test.withColumn(
            "predicted", F.lit(None).cast("double"))
        off = [F.sqrt(F.avg((guess - F.col("seconds")) ** 2)) for guess in (F.col("predicted"), F.lit(mean).cast("double"))]
        out = out.unionByName(judged.agg(off[0].alias("rmse"), off[1].alias("baseline_rmse")).select(
            F.lit(k).alias("split"), F.lit(sum(sizes.values()) - held_out).cast("bigint").alias("train_trips"),
            F.lit(held_out).cast("bigint").alias("test_trips"), "rmse", "baseline_rmse"))
    return out


def stop_position_check(calls: DataFrame, fixes: DataFrame) -> DataFrame:
    """Distance of each call's reported position from the median fix of buses standing at its stop.

    A fix belongs to a stop if its trip was calling there at that time, and
    counts once per stop. Positions come in a plane and are turned to degrees.
    """
    fixes = fixes.select("fix_id", "trip_id", "act_time", finite("latitude").alias("latitude"),
                         finite("longitude").alias("longitude")).dropna()
    visits = calls.select("trip_id", "location_id", "arrive_time", "leave_time").dropna().distinct()
    standing = fixes.join(visits, "trip_id").where("act_time between arrive_time and leave_time").select(
        "location_id", "fix_id", "latitude", "longitude").distinct()
    learned = standing.groupBy("location_id").agg(
        F.count("*").alias("fixes"), F.median("latitude").alias("learned_latitude"),
        F.median("longitude").alias("learned_longitude"))
    x = F.radians(F.lit(-123) + (finite("x_coordinate") - 7640000) / 260000)
    y = F.radians(F.lit(45.3) + (finite("y_coordinate") - 680000) / 360000)
    lat, lon = F.radians("learned_latitude"), F.radians("learned_longitude")
    chord = F.sin((y - lat) / 2) ** 2 + F.cos(y) * F.cos(lat) * F.sin((x - lon) / 2) ** 2
    return calls.join(learned, "location_id", "left").select(
        "event_id", "location_id", F.coalesce("fixes", F.lit(0)).cast("bigint").alias("fixes"),
        "learned_latitude", "learned_longitude", (2 * EARTH_RADIUS_M * F.asin(F.sqrt(chord))).alias("distance_m"))
