"""Learning an AQI forecast from the past, and scoring it on later requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.functions.time import floor_hour, parse_stamp
from aerocast.operators.documents import first_documents
from aerocast.operators.learned import air_features, fit_weights, learned_forecast, observed_days, typical_traffic, with_observed
from aerocast.operators.observed import observed_hourly
from aerocast.plans.forecasting import aqi_forecast_job
from aerocast.plans.storage import history_samples
from aerocast.session import prepare
from aerocast.sources.tables import Tables
from aerocast.sources.zones import read_back, zone_path

TEST_DAYS = 14


def learn_forecast(tables: Tables, cutoff, path: str) -> None:
    """Fit the learned forecast on rows stamped before ``cutoff`` and store it at ``path``, one row."""
    past = lambda rows: rows.where(parse_stamp("request_time") < F.lit(cutoff).cast("timestamp_ntz"))
    air = past(tables.air_docs)
    traffic = typical_traffic(history_samples(past(tables.traffic_history)))
    weights = fit_weights(air_features(first_documents(air)), observed_days(observed_hourly(air)), traffic)
    model = tables.spark.createDataFrame([(cutoff, traffic, weights)], "cutoff date, traffic array<double>, weights array<array<double>>")
    model.write.mode("overwrite").parquet(path)


def learned_forecast_backtest(spark: SparkSession, root: str, test_days: int = TEST_DAYS) -> DataFrame:
    """Error of the learned and the live forecast on the latest ``test_days`` of requests, by lead time.

    The model learns from what was stamped before those days. It is stored,
    and so are its forecasts, one per test request.
    """
    prepare(spark)
    t = Tables(spark, root)
    out = zone_path(spark, root, "learned")
    live = aqi_forecast_job(spark, root).withColumn("request_date", F.to_date(parse_stamp("request_time")))
    cutoff = live.agg(F.date_sub(F.max("request_date"), test_days - 1)).first()[0]
    learn_forecast(t, cutoff, f"{out}/model")
    model = read_back(spark, f"{out}/model").first()

    tests = live.where(F.col("request_date") >= F.lit(cutoff)).select(
        "request_id", "id_location", "request_time", floor_hour(parse_stamp("request_time")).alias("h0"), F.col("predictions").alias("live")
    )
    rows = tests.join(air_features(first_documents(t.air_docs)).drop("id_location", "h0"), "request_id", "left")
    # A document without a dated reading still has the seed of the live forecast.
    rows = rows.withColumn("newest", F.coalesce("newest", F.get("live", F.lit(0)))).fillna(0.0, ["drift"])
    learned_forecast(rows, model.weights, model.traffic).drop("latest", "usual", "newest", "drift").write.mode("overwrite").parquet(f"{out}/forecasts")

    values = lambda lead: [F.get("live", lead).alias("live"), F.get("learned", lead - 1).alias("learned")]
    pairs = with_observed(read_back(spark, f"{out}/forecasts"), observed_days(observed_hourly(t.air_docs)), values)
    error = lambda forecast: F.avg(F.abs(F.col(forecast) - F.col("observed")))
    return pairs.groupBy("lead").agg(F.count("*").alias("pairs"), error("live").alias("live_mae"), error("learned").alias("learned_mae"))
