"""Predict arrival delays from what is known at take-off."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.numbers import to_number
from aerolake.operators.latest import latest_per_key
from aerolake.plans.reports import load_flights
from aerolake.session import work_folder

#: Numbers known when a flight takes off.
KNOWN_AT_TAKE_OFF = ["DepDelay", "TaxiOut", "CRSElapsedTime", "Distance", "CRSDepTime"]


def take_off_features(flights: DataFrame) -> DataFrame:
    """``uuid``, ``arr_delay`` and a number and a missing mark for each known field."""
    numbers = [F.coalesce(to_number(name), F.lit(0.0)).alias(name) for name in KNOWN_AT_TAKE_OFF]
    missing = [to_number(name).isNull().cast("double").alias(f"no_{name}") for name in KNOWN_AT_TAKE_OFF]
    return flights.select("uuid", to_number("ArrDelay").alias("arr_delay"), *numbers, *missing)


def train_arrival_delay(flights: DataFrame, path: str) -> None:
    """Fit a linear model on flights with an arrival delay and save it at ``path``, which must be new."""
    names = [*KNOWN_AT_TAKE_OFF, *[f"no_{name}" for name in KNOWN_AT_TAKE_OFF]]
    stages = [
        VectorAssembler(inputCols=names, outputCol="features"),
        LinearRegression(labelCol="arr_delay", regParam=0.01, solver="normal"),
    ]
    Pipeline(stages=stages).fit(take_off_features(flights).where("arr_delay is not null")).save(path)


def predict_arrival_delays(flights: DataFrame, path: str) -> DataFrame:
    """``uuid``, ``arr_delay`` and ``prediction`` by the model saved at ``path``, one row per uuid."""
    order = [*KNOWN_AT_TAKE_OFF, "arr_delay"]
    rows = latest_per_key(take_off_features(flights), ["uuid"], order=order, drop_null_keys=False)
    return PipelineModel.load(path).transform(rows).select("uuid", "arr_delay", "prediction")


def predict_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from 2015 and 2016, predict the flights of 2017 and report the error.

    The model, its predictions and its mean absolute error beside that of the mean delay are
    kept under the shared folder. Without any flight to learn from, every prediction is zero.
    """
    work = work_folder(spark, "arrival_delay")
    flights = load_flights(spark, folder)
    past = flights.where(F.col("Year").isin("2015", "2016"))
    later = flights.where((F.col("Year") == "2017") & (F.col("Cancelled") == "0"))
    mean = past.agg(F.avg(to_number("ArrDelay"))).first()[0]
    if mean is None:
        rows = latest_per_key(take_off_features(later), ["uuid"], order=["arr_delay"], drop_null_keys=False)
        predicted = rows.select("uuid", "arr_delay", F.lit(0.0).alias("prediction"))
    else:
        train_arrival_delay(past, f"{work}/model")
        predicted = predict_arrival_delays(later, f"{work}/model")
    predicted.write.parquet(f"{work}/predictions")
    predicted = spark.read.parquet(f"{work}/predictions")
    errors = predicted.agg(
        F.avg(F.abs(F.col("prediction") - F.col("arr_delay"))).alias("mean_error"),
        F.avg(F.abs(F.lit(mean or 0.0) - F.col("arr_delay"))).alias("mean_error_of_mean"),
    )
    errors.write.parquet(f"{work}/errors")
    return predicted
