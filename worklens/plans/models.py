"""Model jobs: overdue risk scoring and hours estimation over the current state."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from worklens.operators import models
from worklens.plans.state import current_frame
from worklens.session import work_path

log = logging.getLogger(__name__)


def _model_path(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Default folder of a model trained on the tables in ``tables_dir``."""
    tag = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    return work_path(spark, "models", name, tag)


def overdue_risk_model(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                       retrain: bool = False, current_table: str | None = None) -> DataFrame:
    """Score every current work item's probability of being overdue.

    The fitted pipeline is saved at ``model_path`` and reused by later runs.
    """
    model_path = model_path or _model_path(spark, "overdue_risk", tables_dir)
    current = current_frame(spark, tables_dir, current_table)
    scored, _ = models.overdue_scores(current, model_path, retrain)
    return scored.select("id", "overdue_probability")


def hours_estimate_model(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                         retrain: bool = False, current_table: str | None = None) -> DataFrame:
    """Estimate every current work item's hours from story points, type, priority and project."""
    model_path = model_path or _model_path(spark, "hours_estimate", tables_dir)
    current = current_frame(spark, tables_dir, current_table)
    scored, _ = models.hours_estimates(current, model_path, retrain)
    return scored
