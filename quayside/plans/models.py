"""Predictive queries: wait-time model, long-wait risk, call forecast, port profiles.

* The wait model and the long-wait risk are ridge-penalised linear models of
  what is known when a ship arrives: port, berth, calendar, kind of operation
  and navigation, and owner nationality.  Attributes are hashed into a vector of
  fixed width, so ports and berths of any number need no dictionary.
* The forecast scales each state's average seasonal profile to its latest
  yearly level.
* Port profiles cluster ports by their commodity mix with k-means.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.geography import state_key
from quayside.functions.parsing import DECIMAL_TYPE
from quayside.operators.scopes import MONTH, YEAR
from quayside.plans.facts import cargo_rows_from, port_call_fact_from
from quayside.sources.workspace import run_folder

WAIT = "tempo_espera_atracacao"
TRAIN_YEARS = (2021, 2022)
TEST_YEAR = 2023
LONG_WAIT_HOURS = 48

#: What a wait is predicted from, as SQL over the port-call fact.
ATTRIBUTES = {
    "port": "cdtup",
    "berth": "id_berco",
    "month": "string(month(data_chegada))",
    "weekday": "string(weekday(data_chegada))",
    "hour": "string(hour(data_chegada))",
    "navigation": "tipo_de_navegacao_da_atracacao",
    "operation": "tipo_de_operacao",
    "nationality": "string(nacionalidade_do_armador)",
}
#: Slots that ports, and all other attributes, are hashed into.
PORT_SLOTS, OTHER_SLOTS = 1 << 12, 1 << 14
#: The penalty pulls an effect towards none as this many rows without one would.
#: Ports differ most, so their effects are held back least.
PORT_PRIOR_ROWS, PRIOR_ROWS = 1, 1000
MAX_ITERATIONS, TOLERANCE = 30, 1e-4


def _arrivals(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Berthings with a known wait and their ``features``: training years, and the year to predict."""
    fact = port_call_fact_from(spark, root).where(
        F.col(WAIT).isNotNull() & F.col(YEAR).isin(*TRAIN_YEARS, TEST_YEAR)
    )
    rows = fact.selectExpr(
        "id_atracacao", "source_year", f"{YEAR} AS year", f"{WAIT} AS actual",
        f"{WAIT} > {LONG_WAIT_HOURS} AS long_wait", *[f"{sql} AS {name}" for name, sql in ATTRIBUTES.items()],
    )
    lighter = Vectors.dense([(PRIOR_ROWS / PORT_PRIOR_ROWS) ** 0.5] * PORT_SLOTS)
    for step in (
        FeatureHasher(inputCols=["port"], outputCol="_port", numFeatures=PORT_SLOTS),
        ElementwiseProduct(inputCol="_port", outputCol="_ports", scalingVec=lighter),
        FeatureHasher(inputCols=[a for a in ATTRIBUTES if a != "port"], outputCol="_others", numFeatures=OTHER_SLOTS),
        VectorAssembler(inputCols=["_ports", "_others"], outputCol="features"),
    ):
        rows = step.transform(rows)
    rows = rows.select("id_atracacao", "source_year", "year", "actual", "long_wait", "features").checkpoint()
    return rows.where(F.col("year") != TEST_YEAR), rows.where(F.col("year") == TEST_YEAR)


def _fitted(spark: SparkSession, estimator: Estimator, train: DataFrame) -> Model:
    """The fitted model as stored, which unlike a fresh one does not carry its training table to the tasks."""
    folder = run_folder(spark, "wait-model")
    model = estimator.fit(train)
    model.write().save(folder)
    return type(model).load(folder)


def wait_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted wait to berth for each 2023 berthing, learnt from 2021-2022.

    The model is fitted on the logarithm of the wait, which a few very long
    waits do not dominate.  Without training rows the prediction is NULL.
    """
    train, test = _arrivals(spark, root)
    columns = ["id_atracacao", "source_year", F.col("actual").cast(DECIMAL_TYPE).alias("actual")]
    n = train.count()
    if not n:
        return test.select(*columns, F.lit(None).cast("double").alias("predicted"))
    estimator = LinearRegression(
        labelCol="label", solver="l-bfgs", regParam=PRIOR_ROWS / n, standardization=False,
        maxIter=MAX_ITERATIONS, tol=TOLERANCE,
    )
    logs = F.log1p(F.greatest(F.col("actual").cast("double"), F.lit(0.0)))
    model = _fitted(spark, estimator, train.withColumn("label", logs))
    return model.transform(test).select(*columns, F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted"))


def long_wait_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each 2023 berthing waits more than 48 hours to berth.

    Learnt from 2021-2022 by logistic regression.  Without training rows the
    probability is NULL.
    """
    train, test = _arrivals(spark, root)
    columns = ["id_atracacao", "source_year", "long_wait"]
    n = train.count()
    if not n:
        return test.select(*columns, F.lit(None).cast("double").alias("probability"))
    estimator = LogisticRegression(
        labelCol="label", regParam=PRIOR_ROWS / n, standardization=False, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    model = _fitted(spark, estimator, train.withColumn("label", F.col("long_wait").cast("double")))
    return model.transform(test).select(*columns, vector_to_array("probability")[1].alias("probability"))


def monthly_calls_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each state's monthly berthings in 2023 forecast from 2021 and 2022.

    The forecast is the state's mean count for that calendar month over the
    two years, scaled by the ratio of its 2022 total to its two-year mean
    total: the seasonal shape of both years at the latest year's level.
    """
    fact = port_call_fact_from(spark, root).where(F.col(YEAR).isNotNull())
    counts = (
        fact.select(state_key("sguf").alias("state"), YEAR, MONTH)
        .where(F.col("state").isNotNull() & F.col(YEAR).isin(*TRAIN_YEARS, TEST_YEAR))
        .groupBy("state", YEAR, MONTH)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    wide = counts.groupBy("state", MONTH).agg(
        *[F.sum(F.when(F.col(YEAR) == y, F.col("n")).otherwise(0)).alias(f"y{y}") for y in (*TRAIN_YEARS, TEST_YEAR)]
    )
    grid = counts.select("state").distinct().select("state", F.explode(F.sequence(F.lit(1), F.lit(12))).alias(MONTH))
    full = grid.join(wide, ["state", MONTH], "left").na.fill(0)
    per_state = Window.partitionBy("state")
    first, last = (f"y{y}" for y in TRAIN_YEARS)
    mean_month = (F.col(first) + F.col(last)) / 2.0
    mean_total = (F.sum(first).over(per_state) + F.sum(last).over(per_state)) / 2.0
    level = F.when(mean_total > 0, F.sum(last).over(per_state) / mean_total).otherwise(F.lit(1.0))
    return full.select(
        "state",
        F.col(MONTH).cast("int").alias("month"),
        F.col(f"y{TEST_YEAR}").cast("bigint").alias("actual"),
        (mean_month * level).cast("double").alias("forecast"),
    )


PROFILE_CLUSTERS = 5


def port_commodity_clusters(spark: SparkSession, root: str, k: int = PROFILE_CLUSTERS) -> DataFrame:
    """Ports clustered by their commodity mix (share of net tonnes per 2-digit group).

    Returns each port's cluster, its net tonnes and its largest commodity
    group.  The groups are the two-digit commodity chapters, a fixed small
    set, so the share vector has bounded width.
    """
    rows = cargo_rows_from(spark, root).where(
        F.col("porto_atracacao").isNotNull() & F.col("stsh2").isNotNull() & F.col("peso_liquido").isNotNull()
    )
    tonnes = rows.groupBy("porto_atracacao", "stsh2").agg(F.sum(F.col("peso_liquido").cast("double")).alias("t"))
    tonnes = tonnes.checkpoint()  # small; every later step reads it
    per_port = tonnes.groupBy("porto_atracacao").agg(
        F.sum("t").alias("net_tonnes"), F.max_by("stsh2", F.struct("t", "stsh2")).alias("main_group")
    )
    shares = tonnes.join(per_port, "porto_atracacao").select(
        "porto_atracacao",
        "stsh2",
        F.when(F.col("net_tonnes") > 0, F.col("t") / F.col("net_tonnes")).otherwise(0.0).alias("share"),
    )
    # The two-digit chapters present: a fixed, small set that bounds the width.
    groups = sorted(r["stsh2"] for r in shares.select("stsh2").distinct().collect())
    wide = shares.groupBy("porto_atracacao").pivot("stsh2", groups).agg(F.first("share")).na.fill(0.0)
    features = VectorAssembler(inputCols=groups, outputCol="features").transform(
        wide.join(per_port, "porto_atracacao")
    )
    n_ports = features.count()
    model = KMeans(k=max(1, min(k, n_ports)), seed=7, featuresCol="features", predictionCol="cluster").fit(features)
    clustered = model.transform(features)
    return clustered.select(
        "porto_atracacao",
        F.col("cluster").cast("int"),
        F.col("net_tonnes").cast(DECIMAL_TYPE).alias("net_tonnes"),
        "main_group",
    )
