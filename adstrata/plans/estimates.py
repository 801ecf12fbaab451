"""Plans with approximate or model-based results, which are therefore tested for accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from adstrata.jobs.reach import daily_summary_table, write_daily_summaries
from adstrata.models.invalid_traffic import score_users
from adstrata.models.returning import predict_returns
from adstrata.models.segments import segment_users
from adstrata.models.traffic import forecast_traffic
from adstrata.models.value import forecast_values
from adstrata.operators import sketches
from adstrata.operators.rollup import gold_aggregates
from adstrata.plans import tables
from adstrata.sources import files
from adstrata.sources.layers import read_silver
from adstrata.sources.parquet import write_folder
from adstrata.sources.scratch import create_scratch_folder

# Start of the dataset's last week, which is held out to evaluate predictions.
LAST_WEEK_START = "2026-03-16"


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week active users from one stored sketch per day.

    Distinct counts aren't additive across days, but sketches can be merged without rereading events.
    """
    summaries_path = files.child(create_scratch_folder(spark), "summaries")
    write_daily_summaries(tables.ad_events(spark, data_dir), summaries_path)
    return sketches.estimate_active_users(
        daily_summary_table(spark, summaries_path).read()
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quartiles and tail percentiles of event values, which window means hide.

    They are computed in one pass, with a rank error of at most 0.05% of the day's value count.
    """
    return sketches.daily_value_quantiles(
        tables.ad_events(spark, data_dir), (25, 50, 75, 90, 99)
    )


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users with at least 1% of all events.

    These hot keys cause data skew. A sketch finds them without counting every user.
    """
    return sketches.frequent_users(tables.ad_events(spark, data_dir))


def user_sample(spark: SparkSession, data_dir: str, share: float = 0.1) -> DataFrame:
    """Write the full silver history of a deterministic user sample (default 10%) and roll it up.

    A trial run on the sample gives exact metrics for its users and selects the same users each time.
    """
    sample_path = create_scratch_folder(spark)
    history = tables.silver_history(spark, data_dir)
    write_folder(sketches.sample_users(history, share), sample_path, "append")
    sample = read_silver(spark, sample_path)
    return sample.groupBy("user_id").agg(
        count("*").alias("silver_rows"), *gold_aggregates()
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the users in the published gold table into four segments by revenue and activity.

    Returns one row per user, with their two scores, their segment and its centroid.
    """
    return segment_users(tables.gold_snapshot(spark, data_dir))


def traffic_forecast(
    spark: SparkSession, data_dir: str, as_of: str = LAST_WEEK_START
) -> DataFrame:
    """Return forecast and actual hourly event counts for the week starting at ``as_of``.

    Daily seasonality, weekly seasonality and trend are fitted on the previous two weeks. The
    streaming job must be sized for the peak hour.
    """
    return forecast_traffic(tables.ad_events(spark, data_dir), as_of)


def user_return_model(
    spark: SparkSession, data_dir: str, as_of: str = LAST_WEEK_START
) -> DataFrame:
    """Predict return probabilities, with actual outcomes, for users active the week before ``as_of``.

    The model only uses events before ``as_of``, so the last week is a valid holdout set.
    """
    return predict_returns(tables.ad_events(spark, data_dir), as_of)


def user_value_forecast(
    spark: SparkSession, data_dir: str, as_of: str = LAST_WEEK_START
) -> DataFrame:
    """Return each user's predicted and actual mean value for the week starting at ``as_of``.

    Outliers are trimmed and estimates for users with few events are shrunk towards the overall
    mean, to the extent that this improved past predictions.
    """
    return forecast_values(tables.ad_events(spark, data_dir), as_of)


def abnormal_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's invalid traffic score and its underlying features.

    Bots inflate gold metrics. They are detected by anomalous event rates, regularity or values.
    Anonymous events can't be attributed to a user, so there is no row for a null ``user_id``.
    """
    return score_users(tables.ad_events(spark, data_dir))
