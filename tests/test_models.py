"""Learned models: held-out quality floors and reuse of a saved model."""

from pyspark.sql import functions as F

from worklens.operators import models as M
from worklens.plans import models as PM
from worklens.plans.state import current_frame


def test_overdue_model_held_out_auc(spark, tables_dir):
    scored, _ = M.overdue_scores(current_frame(spark, tables_dir))
    assert M.held_out_auc(scored) >= 0.80
    bounds = scored.agg(F.min("overdue_probability"), F.max("overdue_probability"),
                        F.count_if(F.col("overdue_probability").isNull())).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0 and bounds[2] == 0


def test_overdue_scores_every_current_item(spark, tables_dir, tmp_path):
    out = PM.overdue_risk_model(spark, tables_dir, model_path=str(tmp_path / "m"))
    assert out.columns == ["id", "overdue_probability"]
    assert out.count() == current_frame(spark, tables_dir).count()


def test_overdue_model_takes_many_types(spark, tables_dir):
    items = current_frame(spark, tables_dir).withColumn("workitemtypeid", F.concat(F.lit("type "), F.pmod(F.hash("id"), F.lit(90))))
    scored, _ = M.overdue_scores(items)
    assert scored.where("overdue_probability between 0 and 1").count() == items.count()


def test_saved_model_is_reused(spark, tables_dir, tmp_path):
    path = str(tmp_path / "model")
    first = {r.id: r.overdue_probability for r in
             PM.overdue_risk_model(spark, tables_dir, model_path=path).collect()}
    again = {r.id: r.overdue_probability for r in
             PM.overdue_risk_model(spark, tables_dir, model_path=path).collect()}
    assert first == again


def test_hours_model_is_no_worse_than_the_mean(spark, tables_dir):
    scored, _ = M.hours_estimates(current_frame(spark, tables_dir))
    model_rmse, mean_rmse = M.held_out_rmse(scored)
    assert model_rmse <= mean_rmse * 1.02
    assert scored.where(F.col("estimated_hours").isNull()).count() == 0


def test_training_derives_the_items_once(spark, tables_dir):
    derived = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            derived.add(batch.num_rows)
            yield batch

    items = current_frame(spark, tables_dir).drop("customfields")
    scored, _ = M.overdue_scores(items.mapInArrow(count, items.schema))
    assert scored.count() == derived.value
