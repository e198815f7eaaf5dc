"""Forecast daily transaction counts per channel a few weeks ahead."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_diff, explode, lit, sequence, weekday

from tellerlake.functions.clock import start_of_day, utc_date
from tellerlake.sources.scratch import materialize

# Half-life of the exponential decay applied to older observations.
_HALF_LIFE_DAYS = 28

# Transaction count at which a channel's own weekly seasonality and the bank's get equal weight.
_PRIOR_TRANSACTIONS = 200


def forecast_volume(
    fact: DataFrame, first: date, last: date, horizon: int = 14
) -> DataFrame:
    """Train on ``first`` through ``last``, and return forecast and actual counts for the next ``horizon`` days.

    The forecast is the channel's recent daily level times a day-of-week factor. Factors for
    low-volume channels are shrunk towards the bank-wide ones.
    """
    if (last - first).days < 6:
        raise ValueError("learning a weekly rhythm takes at least seven days")
    end = last + timedelta(days=horizon)
    ts, day = col("transaction_ts"), col("day")
    in_range = (ts >= start_of_day(first)) & (
        ts < start_of_day(end + timedelta(days=1))
    )
    transactions = fact.filter(col("channel").isNotNull() & in_range).withColumn(
        "day", utc_date(ts)
    )
    counts = materialize(transactions.groupBy("channel", "day").count())
    calendar = explode(sequence(lit(first), lit(end)))
    channels = counts.filter(day <= last).select("channel").distinct()
    series = (
        channels.withColumn("day", calendar)
        .join(counts, ["channel", "day"], "left")
        .fillna(0)
    )
    series = series.withColumn("weekday", weekday(day))

    return (
        series.filter(day > last)
        .join(
            _forecast_by_weekday(series.filter(day <= last), last),
            ["channel", "weekday"],
        )
        .select("channel", "day", "count", "forecast")
        .toDF(
            "channel", "forecast_date", "actual_transactions", "forecast_transactions"
        )
    )


def _forecast_by_weekday(history: DataFrame, last: date) -> DataFrame:
    decay_weight = F.pow(0.5, date_diff(lit(last), "day") / _HALF_LIFE_DAYS)
    channel_window = Window.partitionBy("channel")
    means = (
        history.groupBy("channel", "weekday")
        .agg(
            (F.sum(decay_weight * col("count")) / F.sum(decay_weight)).alias("mean"),
            F.sum("count").alias("seen"),
        )
        .withColumns(
            {
                "level": avg("mean").over(channel_window),
                "seen": F.sum("seen").over(channel_window),
            }
        )
    )
    seasonality = means.groupBy("weekday").agg(
        (F.sum("mean") / F.sum("level")).alias("bank_factor")
    )
    channel_weight = col("seen") / (col("seen") + _PRIOR_TRANSACTIONS)
    forecast = channel_weight * col("mean") + (1 - channel_weight) * col("level") * col(
        "bank_factor"
    )
    return means.join(seasonality, "weekday").select(
        "channel", "weekday", F.round(forecast, 6).alias("forecast")
    )
