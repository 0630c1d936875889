"""Maintenance jobs for stored predictions: deduplicating replayed records and rescoring with a new model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from gaugeworks.models.serving import score
from gaugeworks.operators import evaluation, monitoring
from gaugeworks.sources.outputs import read_parquet_with_schema, write_predictions


def deduplicate_predictions(predictions_df: DataFrame, table_path: str) -> DataFrame:
    """Write the latest prediction for each record to a new table partitioned by class, and return the table."""
    return _write_and_reload(monitoring.latest_predictions(predictions_df), table_path)


def rescore(
    predictions_df: DataFrame, model: PipelineModel, table_path: str
) -> DataFrame:
    """Rescore stored rows with `model` into a new table, and count changed predictions per original `model_name`.

    The original results are preserved as `old_prediction` and `old_alert_probability`.
    """
    previous_df = predictions_df.withColumnsRenamed(
        {name: f"old_{name}" for name in ("prediction", "alert_probability")}
    )
    return evaluation.changed_decisions(
        _write_and_reload(score(model, previous_df), table_path), by=["model_name"]
    )


def _write_and_reload(predictions_df: DataFrame, path: str) -> DataFrame:
    write_predictions(predictions_df, path, mode="errorifexists")
    return read_parquet_with_schema(
        predictions_df.sparkSession, path, predictions_df.schema
    )
