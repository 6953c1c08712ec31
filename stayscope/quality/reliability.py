"""Load reliability metrics per city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.times import seconds_between
from stayscope.operators.ordered import exact_quantiles, max_before


def city_reliability(run_log: DataFrame) -> DataFrame:
    """Return attempts, failures, last success, failure streaks and median successful load duration per city.

    Log rows are deduplicated, and any status other than 'success' counts as a failure.
    """
    order_by = ["start_time", "run_start", "source_ord"]
    succeeded = F.col("status").eqNullSafe("success")
    attempts = run_log.select("city", *order_by, "end_time", "status").distinct()

    # Group each success with the failure streak after it. Failures before the first success form their own group.
    marked = attempts.withColumn("success", F.when(succeeded, F.struct(*order_by)))
    with_prev_success = max_before(
        marked, ["city"], F.col("start_time").cast("date"), order_by, "success"
    )
    streaks = with_prev_success.groupBy(
        "city", F.coalesce("success", "max_before").alias("opened_by")
    ).agg(F.count("*").alias("attempts"), F.count_if(~succeeded).alias("failures"))
    city_stats = streaks.groupBy("city").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        F.max("opened_by.start_time").alias("last_success"),
        F.max(F.struct("opened_by", "failures"))["failures"].alias("failures_since"),
        F.max("failures").alias("longest_failure_streak"),
    )
    duration_seconds = seconds_between(F.col("start_time"), F.col("end_time"))
    successful_attempts = attempts.where(succeeded).withColumn(
        "seconds", duration_seconds
    )
    medians = exact_quantiles(
        successful_attempts, ["city"], "seconds", {"median_seconds": 0.5}
    )
    return city_stats.join(medians.select("city", "median_seconds"), "city", "left")
