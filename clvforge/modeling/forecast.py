"""Each customer's spend in the period after a cutoff, predicted from what was known by then.

The model is trained one period earlier: features as they stood at an earlier
cutoff, beside what those customers then spent. Nothing dated after the later
cutoff can reach a prediction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.config import DEFAULT_CONFIG, ClvConfig
from clvforge.functions import exact_money, md5_fold
from clvforge.modeling import regression as reg
from clvforge.operators.cleaning import annotated_days, clean_from_annotated, daily_orders_from_rollup, with_order_date
from clvforge.operators.features import customer_features
from clvforge.schemas import PREDICTORS

PERIOD_DAYS = 126


def known_features(rollup: DataFrame, cutoff: dt.date, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """The feature table from only the lines dated on or before ``cutoff``, which is also the end date.

    ``rollup`` is the sums per customer and date prefix (``cleaning.prefix_rollup``).
    """
    cfg = cfg.replace(cutoff_date=cutoff, end_date=cutoff)
    past = with_order_date(rollup, cfg).filter(F.col("order_date") <= F.lit(cutoff)).select(rollup.columns)
    return customer_features(clean_from_annotated(annotated_days(past, cfg), cfg), cfg)


def later_spend(rollup: DataFrame, cutoff: dt.date, days: int = PERIOD_DAYS, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each customer's net spend in the ``days`` after ``cutoff``, to the cent."""
    dated = with_order_date(rollup.filter(F.col("customer_id").isNotNull()), cfg)
    after = dated.filter((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.date_add(F.lit(cutoff), days)))
    spend = F.sum(exact_money("order_value")).cast("double")
    return daily_orders_from_rollup(after).groupBy("customer_id").agg(spend.alias("actual_spend"))


def observed_frame(rollup: DataFrame, cutoff: dt.date, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """customer_id, the 13 predictors as known at ``cutoff`` and actual_spend after it, 0 without orders."""
    known = known_features(rollup, cutoff, cfg).select("customer_id", *PREDICTORS)
    spend = F.coalesce("actual_spend", F.lit(0.0)).alias("actual_spend")
    return known.join(later_spend(rollup, cutoff, cfg=cfg), "customer_id", "left").select("customer_id", *PREDICTORS, spend)


def fit_forecast(observed: DataFrame, opts: reg.TrainingOptions = reg.TrainingOptions()) -> PipelineModel | None:
    """A ridge regression of later spend; None without customers to learn from.

    Spend above ``opts.label_cap`` counts as the cap, so that single customers
    do not bend the line. Forests fitted the earlier period better and the next one worse.
    """
    if observed.isEmpty():
        return None
    label = F.least("actual_spend", F.lit(opts.label_cap)).alias("label")
    fold = (md5_fold("customer_id", 4) + 1).alias("fold")  # none is held out
    return reg.fit("linear", observed.select("customer_id", *PREDICTORS, label, fold), opts)


def forecast_errors(forecast: DataFrame, mean_spend: float, cap: float = reg.TrainingOptions().label_cap) -> DataFrame:
    """Root mean squared errors of the forecast and of the mean training spend, with amounts capped."""
    actual, predicted = F.least("actual_spend", F.lit(cap)), F.least("predicted_spend", F.lit(cap))
    return forecast.agg(
        F.sqrt(F.avg((predicted - actual) ** 2)).alias("forecast_rmse"),
        F.sqrt(F.avg((F.lit(float(min(mean_spend, cap))) - actual) ** 2)).alias("mean_rmse"),
        F.count(F.lit(1)).alias("customers"),
    )
