"""Learned models over the current state of work items (Spark ML pipelines).

Both models are Spark ML pipelines: feature columns are built with
built-in expressions, categorical text is indexed or hashed to a fixed
width (so the feature space does not grow with the number of projects),
and the estimators train distributed over the rows. A fitted pipeline is
saved under a model folder and loaded by later runs, which then score
without retraining.

Items whose id ends in '0' are held out of training; the held-out rows give
the quality figure (area under the ROC curve, or RMSE against the mean).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import FeatureHasher, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.sources.sinks import materialize
from worklens.sources.storage import path_exists


HOLD_OUT_SUFFIX = "0"
# Stand-in for a missing numeric feature; trees split it off from real values.
MISSING = -1.0e6


def held_out(id_col: str = "id") -> Column:
    return F.col(id_col).endswith(HOLD_OUT_SUFFIX)


def _hours_between(later: str, earlier: str) -> Column:
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(3.6e9)


def _canonical_text(c: str) -> Column:
    """Case, surrounding spaces and separators folded: ' In Progress' -> 'in-progress'."""
    return F.coalesce(F.regexp_replace(F.lower(F.trim(F.col(c))), "[ _]+", "-"), F.lit("<null>"))


OVERDUE_NUMERIC = ["due_passed", "is_done", "due_after_update_h", "due_after_start_h",
                   "due_after_create_h", "update_after_create_h", "has_due", "progress",
                   "story_point", "hours", "logged_time", "time_entry_count", "display_order"]


def overdue_features(current: DataFrame) -> DataFrame:
    """Numeric and categorical features for the overdue model (label column ``label``)."""
    def num(c: Column) -> Column:
        return F.coalesce(c.cast("double"), F.lit(MISSING))

    due, updated = F.col("due_date"), F.col("updateddate")
    due_passed = (F.when(due.isNull(), F.lit(0.0)).when(updated.isNull(), F.lit(1.0))
                  .otherwise((due < updated).cast("double")))
    return current.select(
        "id",
        F.col("overdue").cast("double").alias("label"),
        due_passed.alias("due_passed"),
        (_canonical_text("stage") == F.lit("done")).cast("double").alias("is_done"),
        num(_hours_between("due_date", "updateddate")).alias("due_after_update_h"),
        num(_hours_between("due_date", "start_date")).alias("due_after_start_h"),
        num(_hours_between("due_date", "createddate")).alias("due_after_create_h"),
        num(_hours_between("updateddate", "createddate")).alias("update_after_create_h"),
        F.col("due_date").isNotNull().cast("double").alias("has_due"),
        num(F.col("progress")).alias("progress"),
        num(F.col("story_point")).alias("story_point"),
        num(F.col("hours")).alias("hours"),
        num(F.col("logged_time")).alias("logged_time"),
        num(F.col("time_entry_count")).alias("time_entry_count"),
        num(F.col("display_order")).alias("display_order"),
        _canonical_text("stage").alias("stage_key"),
        _canonical_text("status").alias("status_key"),
        _canonical_text("workitemtypeid").alias("type_key"))


def fit_overdue(training: DataFrame, seed: int = 7) -> PipelineModel:
    """Boosted trees over times, amounts and categories, however many categories there are."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in ["stage_key", "status_key", "type_key"]]
    assemble = VectorAssembler(
        inputCols=OVERDUE_NUMERIC + [f"{c}_ix" for c in ["stage_key", "status_key", "type_key"]],
        outputCol="features", handleInvalid="keep")
    prepared = Pipeline(stages=[*indexers, assemble]).fit(training)
    # A tree needs a bin for each category, and one for those it has not seen.
    most = max(len(stage.labels) for stage in prepared.stages[:len(indexers)]) + 1
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5,
                        stepSize=0.1, subsamplingRate=0.8, seed=seed, maxBins=max(32, most))
    return PipelineModel(stages=[*prepared.stages, gbt.fit(prepared.transform(training))])


def fit_or_load(fit: Callable[[DataFrame], PipelineModel], features: DataFrame, training: Column, model_path: str | None,
                retrain: bool = False) -> tuple[PipelineModel, DataFrame]:
    """The model saved at ``model_path``, or one fitted on the ``training`` rows and saved there, and the features to score.

    Fitting reads the features many times, so they are stored first; what they
    are derived from is then worked out once.
    """
    if model_path and not retrain and path_exists(features.sparkSession, model_path):
        return PipelineModel.load(model_path), features
    features = materialize(features, "features")
    model = fit(features.where(training))
    if model_path:
        model.write().overwrite().save(model_path)
    return model, features


def overdue_scores(current: DataFrame, model_path: str | None = None,
                   retrain: bool = False) -> tuple[DataFrame, PipelineModel]:
    """Probability that each current item is overdue, with the fitted model.

    Trains on items not held out (unless a saved model is loaded).
    """
    model, features = fit_or_load(fit_overdue, overdue_features(current), ~held_out(), model_path, retrain)
    scored = model.transform(features).select(
        "id", "label", vector_to_array("probability")[1].alias("overdue_probability"))
    return scored, model


def held_out_auc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="overdue_probability",
                                              labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(scored.where(held_out()))


def hours_features(current: DataFrame) -> DataFrame:
    """Story points (clipped, with an outlier flag), type, priority and project."""
    sp = F.col("story_point")
    return current.select(
        "id", "story_point", "workitemtypeid", "prioritiesid", "projectid",
        F.col("hours").alias("label"),
        F.coalesce(F.least(F.greatest(sp, F.lit(0.0)), F.lit(100.0)), F.lit(MISSING))
         .alias("points"),
        (sp.isNull() | (sp < 0) | (sp > 100)).cast("double").alias("points_unusual"),
        _canonical_text("workitemtypeid").alias("type_key"),
        _canonical_text("prioritiesid").alias("priority_key"),
        F.coalesce(F.col("projectid"), F.lit("<null>")).alias("project_key"))


def hours_pipeline() -> Pipeline:
    hashed = FeatureHasher(inputCols=["type_key", "priority_key", "project_key"],
                           outputCol="categories", numFeatures=1 << 10)
    assemble = VectorAssembler(inputCols=["points", "points_unusual", "categories"],
                               outputCol="features")
    # Ridge regression: with weak signal the estimate stays close to the mean
    # instead of fitting noise.
    ridge = LinearRegression(featuresCol="features", labelCol="label", regParam=1.0,
                             elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[hashed, assemble, ridge])


def hours_estimates(current: DataFrame, model_path: str | None = None,
                    retrain: bool = False) -> tuple[DataFrame, PipelineModel]:
    """Estimated hours for every current item, trained on items with known hours."""
    training = ~held_out() & F.col("label").isNotNull()
    model, features = fit_or_load(hours_pipeline().fit, hours_features(current), training, model_path, retrain)
    scored = model.transform(features).select(
        "id", "story_point", "workitemtypeid", "prioritiesid", "projectid",
        F.col("label").alias("hours"), F.col("prediction").alias("estimated_hours"))
    return scored, model


def held_out_rmse(scored: DataFrame) -> tuple[float, float]:
    """(model RMSE, RMSE of predicting the training mean) on held-out items with hours."""
    known = scored.where(F.col("hours").isNotNull())
    mean = known.where(~held_out()).agg(F.avg("hours")).first()[0] or 0.0
    test = known.where(held_out()).withColumn("baseline", F.lit(float(mean)))
    ev = RegressionEvaluator(labelCol="hours", metricName="rmse")
    return (ev.setPredictionCol("estimated_hours").evaluate(test),
            ev.setPredictionCol("baseline").evaluate(test))
