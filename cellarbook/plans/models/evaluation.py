"""Model evaluation on held-out data."""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cellarbook.sources.tables import write_table

log = logging.getLogger(__name__)


def report_mean_absolute_error(
    df: DataFrame, actual: Column, predicted: Column, baseline: Column, path: str
) -> Row:
    """Write, log and return the mean absolute errors of a model and its baseline."""
    errors = df.where(actual.isNotNull()).agg(
        F.count("*").alias("n_rows"),
        F.avg(F.abs(predicted - actual)).alias("model_error"),
        F.avg(F.abs(baseline - actual)).alias("baseline_error"),
    )
    metrics = write_table(errors, path).first()
    log.info("Held-out error, stored in %s: %s", path, metrics.asDict())
    return metrics
