"""Models learned from reviewers' decisions, trained and applied with Spark MLlib.

The code suggester's features are the line's normalised accounts as side-tagged tokens
("d=411900", "c=445000") plus their 4- and 3-digit prefixes, each counted as a feature of its own; the
risk model uses the matcher's own outcome (match type, code count, close level, concern). Training is one
distributed pass (Naive Bayes counts, or logistic-regression gradient steps); scoring is a
per-row model application, so both grow with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizer, HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.audit import latest_reviews
from ..schema import CREDIT_SLOTS, DEBIT_SLOTS, SLOTS
from ..session import settle
from ..sources.tables import read_entry_reviews
from .batches import batch_analysis_full


def account_tokens() -> Column:
    """Side-tagged account tokens with 4- and 3-character prefixes, from normalised slots."""
    parts = []
    for tag, slots in (("d", DEBIT_SLOTS), ("c", CREDIT_SLOTS)):
        for s in slots:
            v = F.col(s)
            for n, name in ((6, ""), (4, "4"), (3, "3")):
                parts.append(F.when(v != "", F.concat(F.lit(f"{tag}{name}="), F.substring(v, 1, n))))
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def reviewed_lines(analysis: DataFrame, reviews: DataFrame) -> DataFrame:
    """Analysed lines joined to their latest review."""
    rv = latest_reviews(reviews).select("batch_id", "line_no", "assigned_tc", "verdict")
    return analysis.join(rv, ["batch_id", "line_no"])


def code_suggester() -> Pipeline:
    """The features are the tokens that occur in reviewed lines, so no two share one."""
    return Pipeline(stages=[
        CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=1 << 24),
        NaiveBayes(modelType="multinomial", smoothing=0.5),
    ])


def fit_code_suggester(labelled: DataFrame):
    """(fitted pipeline, code labels); the label index is fitted apart, so scoring needs no label."""
    data = labelled.where(F.col("assigned_tc").isNotNull()).withColumn("tokens", account_tokens())
    indexer = StringIndexer(inputCol="assigned_tc", outputCol="label", handleInvalid="skip").fit(data)
    model = code_suggester().fit(indexer.transform(data))
    return model, indexer.labels


def suggest_with(fitted, lines: DataFrame) -> DataFrame:
    model, labels = fitted
    scored = model.transform(lines.withColumn("tokens", account_tokens()))
    to_code = IndexToString(inputCol="prediction", outputCol="suggested_tc", labels=labels)
    out = to_code.transform(scored)
    prob = F.array_max(vector_to_array(F.col("probability")))
    return out.withColumn("confidence", prob)


def suggest_codes_learned(spark: SparkSession, data_dir: str, min_codes: int = 3) -> DataFrame:
    """For unmatched lines and lines with at least ``min_codes`` codes: a suggested code.

    The model is trained on every reviewed line with an assigned code (latest review wins).
    """
    analysis = settle(batch_analysis_full(spark, data_dir).select("batch_id", "line_no", *SLOTS, "match_type", "matching_tcs", "n_codes"))
    labelled = settle(reviewed_lines(analysis, read_entry_reviews(spark, data_dir)))  # read by each step of the training
    model = fit_code_suggester(labelled)
    targets = analysis.where(F.col("match_type").isNull() | (F.col("n_codes") >= min_codes))
    out = suggest_with(model, targets)
    return out.select("batch_id", "line_no", "match_type", "matching_tcs", "suggested_tc", "confidence")


def risk_features(df: DataFrame) -> DataFrame:
    """Tokens of the matcher's outcome: match type, concern, code count (by powers of two) and level.

    Reviewers' reassignments follow how the matcher fared much more than which accounts a
    line holds; on held-out reviews the account tokens only added noise.
    """
    mt = F.col("match_type")
    tokens = F.array(
        F.concat(F.lit("mt="), F.coalesce(mt, F.lit("none"))),
        F.concat(F.lit("pc="), F.col("potential_concern")),
        F.concat(F.lit("nc="), F.floor(F.log2(F.col("n_codes") + 1)).cast("string")),
        F.concat(F.lit("lv="), F.coalesce(F.col("best_level"), F.lit(-1)).cast("string")),
    )
    return df.withColumn("tokens", tokens)


def risk_pipeline() -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 10),
        LogisticRegression(maxIter=50, regParam=0.1),
    ])


def fit_risk_model(labelled: DataFrame):
    data = risk_features(labelled).withColumn("label", (F.col("verdict") == "reassigned").cast("double"))
    return risk_pipeline().fit(data)


def concern_risk_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every analysed line with its learned probability of being reassigned, riskiest first.

    The order is a distributed range sort; no ranking window gathers all lines in one task.
    """
    analysis = settle(batch_analysis_full(spark, data_dir).select("batch_id", "line_no", "match_type", "potential_concern", "n_codes", "best_level"))
    labelled = settle(reviewed_lines(analysis, read_entry_reviews(spark, data_dir)))  # read by each step of the training
    model = fit_risk_model(labelled)
    scored = model.transform(risk_features(analysis))
    risk = F.get(vector_to_array(F.col("probability")), 1)
    out = scored.select("batch_id", "line_no", "match_type", "potential_concern", risk.alias("reassign_risk"))
    return out.orderBy(F.col("reassign_risk").desc(), "batch_id", "line_no")
