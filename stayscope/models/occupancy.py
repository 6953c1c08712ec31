"""Forecast each listing's occupancy for the coming weeks from its booking history.

The last days of each city's calendar are held out. The model is trained at a cutoff one horizon
earlier, so both features and labels precede the holdout period, and then applied at the holdout cutoff.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.arithmetic import clamp
from stayscope.operators.lookups import lookup_table
from stayscope.operators.nights import is_booked, nights_with_valid_key
from stayscope.sources.scratch import materialize

HORIZON_DAYS = 14
# Shrinks forecasts towards the listing's historical booked share, more strongly when training data is scarce.
RIDGE_PENALTY = 2.0

# Lookback windows in days. The booked share of each is a feature, along with that of the full history.
_LOOKBACKS = {"last_day": 1, "last_3_days": 3, "last_2_weeks": 14, "last_4_weeks": 28}
_FEATURES = ["overall", *_LOOKBACKS]


def _features_at_cutoff(cutoff: int, horizon: int) -> Column:
    """Aggregate features from nights at least ``cutoff`` days before the end, and the label from the next horizon."""
    days_left = F.col("days_left")

    def booked_share(condition: Column) -> Column:
        return F.avg(F.when(condition, F.col("booked")))

    overall_share = booked_share(days_left >= cutoff)
    lookback_shares = {
        name: booked_share(days_left.between(cutoff, cutoff + days - 1))
        for name, days in _LOOKBACKS.items()
    }
    in_horizon = days_left.between(cutoff - horizon, cutoff - 1)
    return F.struct(
        overall_share.alias("overall"),
        *(
            F.coalesce(share, overall_share).alias(name)
            for name, share in lookback_shares.items()
        ),
        F.count_if(in_horizon).alias("test_nights"),
        booked_share(in_horizon).alias("actual_share"),
    )


def _fit_residual_correction(train_df: DataFrame) -> Column:
    """Fit a ridge regression to the historical share's residuals, building the normal equations in one aggregation."""
    terms = [F.lit(1.0), *map(F.col, _FEATURES)]
    residual = F.col("actual_share") - F.col("overall")
    sums = train_df.agg(
        *(F.sum(term * other) for term in terms for other in (*terms, residual))
    ).first()
    cross_products = np.array([total or 0.0 for total in sums]).reshape(len(terms), -1)
    weights = np.linalg.solve(
        cross_products[:, :-1] + RIDGE_PENALTY * np.eye(len(terms)),
        cross_products[:, -1],
    )
    return sum(term * weight for term, weight in zip(terms, weights.tolist()))


def occupancy_model(calendar: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return the predicted and actual booked share of each listing with both historical and holdout nights.

    The prediction is the listing's historical booked share plus a fitted correction, which is 0 when
    there is no training data.
    """
    nights = nights_with_valid_key(calendar)
    last_dates = lookup_table(
        nights.groupBy("city").agg(F.max("date").alias("last_date"))
    )
    labelled_nights = nights.join(last_dates, "city").withColumns(
        {
            "days_left": F.datediff("last_date", "date"),
            "booked": is_booked().cast("double"),
        }
    )
    features = materialize(
        labelled_nights.groupBy("city", "listing_id").agg(
            _features_at_cutoff(2 * horizon, horizon).alias("earlier"),
            _features_at_cutoff(horizon, horizon).alias("latest"),
        )
    )
    train_df, test_df = (
        features.select("city", "listing_id", f"{period}.*").dropna()
        for period in ("earlier", "latest")
    )

    prediction = clamp(F.col("overall") + _fit_residual_correction(train_df), 0.0, 1.0)
    return test_df.select(
        "city",
        "listing_id",
        "test_nights",
        "actual_share",
        prediction.alias("predicted_share"),
    )
