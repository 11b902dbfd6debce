"""Forecast the moving average of new cases one week ahead, using a single model for all locations.

The model is a ridge regression of the weekly change in ln(1 + average). Its features are ratios computed over each
location's last fourteen reports, so locations of all sizes share one set of weights, and training takes a
single aggregation pass.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistrata.operators.keys import latest
from epistrata.operators.series import AVERAGE_ROWS, location_date_window, with_measures
from epistrata.sources.scratch import materialize, materialized
from epistrata.tables import LOCATION

HORIZON_DAYS = 7
LOOKBACK_REPORTS = 13
RIDGE_PENALTY = 1e-3
FEATURES = ("level", "week_ago", "fortnight_ago", "last_three", "without_peak", "pace")


def build_examples(reports: DataFrame) -> DataFrame:
    """Build the features and target (``actual_avg``, null if unknown) for each report with enough history."""
    # Only SQL supports a range frame over dates, which lets this window reuse the sort of the other windows.
    actual_avg = F.expr(f"""max(moving_avg_7d) over (
            partition by {", ".join(LOCATION)} order by report_date
            range between {HORIZON_DAYS} following and {HORIZON_DAYS} following
        )""")
    examples = with_measures(reports).select(
        *LOCATION,
        "report_date",
        F.date_add("report_date", HORIZON_DAYS).alias("target_date"),
        F.col("moving_avg_7d").alias("current_avg"),
        actual_avg.alias("actual_avg"),
        *(feature.alias(name) for name, feature in _build_feature_columns().items()),
    )
    return examples.filter("fortnight_ago is not null")


def predict(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit the model and add ``predicted_avg`` to ``scoring_df``, using ``current_avg`` if there is no labelled data."""
    labelled = training_df.filter("actual_avg is not null").withColumn(
        "label", F.log1p("actual_avg") - F.col("level")
    )
    if labelled.isEmpty():
        return scoring_df.withColumn(
            "predicted_avg", F.col("current_avg").cast("double")
        )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(
        assembler.transform(labelled)
    )
    predicted = F.greatest(F.expm1(F.col("level") + F.col("prediction")), F.lit(0.0))
    return model.transform(assembler.transform(scoring_df)).select(
        *scoring_df.columns, predicted.alias("predicted_avg")
    )


@materialized
def backtest(reports: DataFrame, cutoff: date) -> DataFrame:
    """Train on targets dated before ``cutoff`` and forecast the reports from ``cutoff`` on that have a known target."""
    labelled = materialize(
        build_examples(reports).filter("actual_avg is not null"), "examples"
    )
    forecasts = predict(
        labelled.filter(F.col("target_date") < cutoff),
        labelled.filter(F.col("report_date") >= cutoff),
    )
    return forecasts.select(
        *LOCATION, "target_date", "current_avg", "actual_avg", "predicted_avg"
    )


@materialized
def next_week(reports: DataFrame) -> DataFrame:
    """Train on all labelled examples and forecast from the latest report of each location with enough history."""
    examples = materialize(build_examples(reports), "examples")
    forecasts = predict(examples, latest(examples, LOCATION, "report_date"))
    return forecasts.select(*LOCATION, "target_date", "current_avg", "predicted_avg")


def _build_feature_columns() -> dict[str, Column]:
    level = F.log1p("moving_avg_7d")
    window = location_date_window().rowsBetween(1 - AVERAGE_ROWS, 0)
    avg_without_peak = (
        F.sum("new_confirmed").over(window) - F.max("new_confirmed").over(window)
    ) / (AVERAGE_ROWS - 1)
    days_per_report = (
        F.datediff(
            "report_date",
            F.lag("report_date", AVERAGE_ROWS).over(location_date_window()),
        )
        / AVERAGE_ROWS
    )
    return {
        "level": level,
        "week_ago": F.log1p(
            F.lag("moving_avg_7d", AVERAGE_ROWS).over(location_date_window())
        )
        - level,
        "fortnight_ago": F.log1p(
            F.lag("moving_avg_7d", LOOKBACK_REPORTS).over(location_date_window())
        )
        - level,
        "last_three": F.log1p(
            F.avg("new_confirmed").over(location_date_window().rowsBetween(-2, 0))
        )
        - level,
        "without_peak": F.log1p(avg_without_peak) - level,
        "pace": F.log(days_per_report),
    }
