"""Machine learning queries: ticket predictions, satisfaction drivers and volume forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallydesk.functions.frames import evaluate_once
from tallydesk.learning import adjusted_ratings, forecast, predictions, regression
from tallydesk.learning.segments import SegmentModel
from tallydesk.queries.inputs import (
    FORECAST_START,
    TRAINING_END,
    load_staged_tickets,
    load_ticket_counts,
)
from tallydesk.storage.scratch import new_scratch_path
from tallydesk.vocabulary import UNTRIAGED_LEVEL


def predict_sla_breach(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on tickets opened before `training_end` and predict the SLA breach probability of later tickets."""
    train_df, test_df = _split_train_test(
        load_staged_tickets(spark, data_dir), training_end
    )
    scored_df = predictions.predict_breach(
        _save_and_reload(spark, predictions.fit_breach_model(train_df)), test_df
    )
    return scored_df.select(
        "ticket_id", "ticket_date", "resolution_days", "breach_probability"
    )


def predict_resolution_days(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on tickets opened before `training_end` and predict days to resolution for later tickets."""
    train_df, test_df = _split_train_test(
        load_staged_tickets(spark, data_dir), training_end
    )
    scored_df = predictions.predict_duration(
        _save_and_reload(spark, predictions.fit_duration_model(train_df)), test_df
    )
    return scored_df.select(
        "ticket_id", "ticket_date", "resolution_days", "predicted_days"
    )


def suggest_missing_priority(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Suggest a priority for tickets missing one, and score labeled holdout tickets for evaluation."""
    tickets = load_staged_tickets(spark, data_dir)
    train_df, _ = _split_train_test(tickets, training_end)
    level = col("priority_level")
    is_holdout = level.isin(*predictions.ASSIGNED_PRIORITIES) & (
        col("ticket_date") >= training_end
    )
    inference_df = evaluate_once(tickets, "ticket_date", "priority_level").filter(
        level.isNull() | (level == UNTRIAGED_LEVEL) | is_holdout
    )
    scored_df = predictions.suggest_priority(
        _save_and_reload(spark, predictions.fit_priority_model(train_df)), inference_df
    )
    return scored_df.select(
        "ticket_id", "ticket_date", "priority_level", "suggested_level"
    )


def satisfaction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of resolution speed and SLA breaches on ratings, controlling for ticket segment."""
    return regression.rating_regression(
        load_ticket_counts(spark, data_dir, regression.REGRESSION_KEYS)
    )


def agent_adjusted_csat(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Compute each agent's mean rating, adjusted for requester bias and small sample sizes."""
    return adjusted_ratings.adjusted_csat(load_staged_tickets(spark, data_dir), penalty)


def forecast_weekly_volume(
    spark: SparkSession, data_dir: str, first_week: date = FORECAST_START
) -> DataFrame:
    """Forecast weekly ticket volume per category for one quarter from prior weeks, alongside the actuals."""
    return forecast.forecast_weekly_volume(
        load_ticket_counts(spark, data_dir, forecast.FORECAST_KEYS), first_week
    )


def _split_train_test(
    tickets: DataFrame, training_end: date
) -> tuple[DataFrame, DataFrame]:
    df = evaluate_once(tickets, "ticket_date")
    ticket_date = col("ticket_date")
    return df.filter(ticket_date < training_end), df.filter(ticket_date >= training_end)


def _save_and_reload(spark: SparkSession, model: SegmentModel) -> SegmentModel:
    model_path = new_scratch_path(spark, "model")
    model.save(model_path)
    return SegmentModel.load(spark, model_path)
