"""Learned models evaluated on reviews held out from training."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerlens.plans import learned
from ledgerlens.plans.batches import batch_analysis_full
from ledgerlens.session import settle
from ledgerlens.sources.tables import read_entry_reviews


def _labelled(spark, data_dir):
    analysis = batch_analysis_full(spark, data_dir)
    return settle(learned.reviewed_lines(analysis, read_entry_reviews(spark, data_dir)))


def test_code_suggester_beats_majority_on_held_out_reviews(spark, data_root):
    data = _labelled(spark, f"{data_root}/sf0.01").where(F.col("assigned_tc").isNotNull())
    train, test = data.randomSplit([0.8, 0.2], seed=7)
    model = learned.fit_code_suggester(train)
    scored = learned.suggest_with(model, test)
    accuracy = scored.where(F.col("suggested_tc") == F.col("assigned_tc")).count() / max(test.count(), 1)
    majority = train.groupBy("assigned_tc").count().orderBy(F.desc("count")).first()[0]
    baseline = test.where(F.col("assigned_tc") == majority).count() / max(test.count(), 1)
    assert accuracy > baseline


def test_risk_model_ranks_held_out_reassignments(spark, data_root):
    data = _labelled(spark, f"{data_root}/sf0.1")
    train, test = data.randomSplit([0.8, 0.2], seed=1)
    model = learned.fit_risk_model(train)
    scored = model.transform(learned.risk_features(test)).withColumn(
        "label", (F.col("verdict") == "reassigned").cast("double"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    assert auc > 0.5
