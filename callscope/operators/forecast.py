"""Hourly call-volume forecast per call type.

The forecast for an hour of the week is the mean volume of that weekday and
hour over the observed weeks (slots without calls count as zero), scaled by
the ratio of the most recent week's volume to the mean weekly volume, so a
growing or shrinking level carries into the forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_HOURS = 7 * 24
HOUR_US = 3_600_000_000
WEEK_US = 7 * 24 * HOUR_US


def hourly_volume_forecast(clean: DataFrame, train_end_us: int | None = None,
                           horizon_hours: int = HORIZON_HOURS) -> DataFrame:
    """Forecast (call_type, hour_start, forecast_calls) for the hours from
    ``train_end_us`` (microseconds since the epoch; by default the hour
    after the last call), learning from the calls before it."""
    timed = clean.where(F.col("timestamp").isNotNull() & F.col("call_type").isNotNull())
    span = timed.agg(F.min(F.unix_micros("timestamp")).alias("lo"),
                     F.max(F.unix_micros("timestamp")).alias("hi")).first()
    if span["lo"] is None:
        return clean.sparkSession.createDataFrame(
            [], "call_type string, hour_start timestamp, forecast_calls double")
    first_hour = span["lo"] // HOUR_US * HOUR_US
    end = train_end_us if train_end_us is not None else (span["hi"] // HOUR_US + 1) * HOUR_US
    weeks = max((end - first_hour) / WEEK_US, 1e-9)
    micros = F.unix_micros("timestamp")
    train = timed.where(micros < end)

    slot = (F.dayofweek("timestamp") * 24 + F.hour("timestamp")).alias("slot")
    profile = train.groupBy("call_type", slot).agg((F.count(F.lit(1)) / weeks).alias("mean_calls"))
    level = train.groupBy("call_type").agg(
        (F.count_if(micros >= end - WEEK_US) / (F.count(F.lit(1)) / weeks)).alias("level"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(horizon_hours - 1)))
    grid = (
        level.select("call_type", "level", hours.alias("hour"))
        .withColumn("hour_start", F.timestamp_micros(F.lit(end) + F.col("hour") * HOUR_US))
        .withColumn("slot", F.dayofweek("hour_start") * 24 + F.hour("hour_start"))
    )
    return (
        grid.join(profile, ["call_type", "slot"], "left")
        .select("call_type", "hour_start",
                (F.coalesce(F.col("mean_calls"), F.lit(0.0)) * F.col("level")).alias("forecast_calls"))
    )
