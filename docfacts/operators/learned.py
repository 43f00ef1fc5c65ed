"""Learned classifiers with Spark ML: risk-factor pages and risk categories.

Both are TF-IDF over letter tokens into logistic regression, trained and
applied as distributed Spark ML pipelines. Hold-out sets are chosen by a
hash of the grouping key (URL or description), so a group is either wholly
in training or wholly held out, and the split is repeatable.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.functions.text import canonical_category
from docfacts.operators.classify import RISK_CLASS, class_pages
from docfacts.session import staged

TOKEN_PATTERN = r"\p{L}+"
log = logging.getLogger("docfacts.learned")


def record_metrics(spark: SparkSession, path: str, **metrics: float) -> None:
    """Log held-out metrics and store them as a one-row JSON table next to the model."""
    log.info("held-out metrics %s: %s", path, metrics)
    row = spark.createDataFrame([tuple(float(v) for v in metrics.values())], ", ".join(f"{k} double" for k in metrics))
    row.write.mode("overwrite").json(path)


def holdout_flag(key: Column, fraction: float = 0.2, seed: int = 17) -> Column:
    """True for a repeatable pseudo-random ``fraction`` of keys."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(10_000)) < int(fraction * 10_000)


def _term_counts(input_col: str, num_features: int = 1 << 14, bigrams: bool = True) -> list:
    stages = [RegexTokenizer(inputCol=input_col, outputCol="_tok", pattern=TOKEN_PATTERN, gaps=False,
                             toLowercase=True),
              HashingTF(inputCol="_tok", outputCol="_tf1", numFeatures=num_features)]
    features = ["_tf1"]
    if bigrams:
        stages += [NGram(n=2, inputCol="_tok", outputCol="_bi"),
                   HashingTF(inputCol="_bi", outputCol="_tf2", numFeatures=num_features)]
        features.append("_tf2")
    return [*stages, VectorAssembler(inputCols=features, outputCol="_tf")]


def _text_features(input_col: str) -> list:
    return [*_term_counts(input_col), IDF(inputCol="_tf", outputCol="features")]


@dataclass
class BinaryMetrics:
    precision: float
    recall: float
    f1: float
    held_out: int


def binary_metrics(pred: DataFrame, label: str = "label", predicted: str = "is_risk") -> BinaryMetrics:
    """Precision, recall and F1 of a boolean prediction, computed by one aggregation."""
    r = pred.agg(F.count_if(F.col(label) & F.col(predicted)).alias("tp"),
                 F.count_if(~F.col(label) & F.col(predicted)).alias("fp"),
                 F.count_if(F.col(label) & ~F.col(predicted)).alias("fn"),
                 F.count(F.lit(1)).alias("n")).first()
    p = r["tp"] / (r["tp"] + r["fp"]) if r["tp"] + r["fp"] else 0.0
    rc = r["tp"] / (r["tp"] + r["fn"]) if r["tp"] + r["fn"] else 0.0
    f1 = 2 * p * rc / (p + rc) if p + rc else 0.0
    return BinaryMetrics(p, rc, f1, r["n"])


def labeled_pages(pages: DataFrame, labels: DataFrame, page_class: str = RISK_CLASS) -> DataFrame:
    """Every page with ``label``: whether it is listed under ``page_class``, null for URLs without a successful classification.

    Labels are one row per URL, so pages are shuffled at most once.
    """
    answered = labels.filter(F.col("error").isNull()).select("file_url").distinct()
    positive = class_pages(labels).filter(F.col("page_class") == page_class).groupBy("file_url").agg(
        F.collect_set("page_no").alias("_listed"))
    by_url = answered.join(positive, "file_url", "left").select(
        "file_url", F.coalesce("_listed", F.array().cast("array<int>")).alias("_listed"))
    return pages.join(by_url, "file_url", "left").withColumn("label", F.array_contains("_listed", F.col("page_no"))).drop("_listed")


def _classifier(kind: str, max_iter: int):
    if kind == "naive_bayes":
        return NaiveBayes(featuresCol="features", labelCol="_y", modelType="multinomial", smoothing=1.0)
    return LogisticRegression(featuresCol="features", labelCol="_y", maxIter=max_iter, regParam=1e-4)


def train_page_classifier(training: DataFrame, kind: str = "naive_bayes", max_iter: int = 50) -> PipelineModel:
    """Fit term weights and a classifier to term counts: one-pass Naive Bayes by default, or logistic regression."""
    pipeline = Pipeline(stages=[IDF(inputCol="_tf", outputCol="features"), _classifier(kind, max_iter)])
    return pipeline.fit(training.withColumn("_y", F.col("label").cast("double")))


def score_pages(model: PipelineModel, pages: DataFrame) -> DataFrame:
    """``pages`` with score (probability of the class) and is_risk (score >= 0.5)."""
    score = vector_to_array("probability")[1]
    return model.transform(pages).select(*pages.columns, score.alias("score"), (score >= 0.5).alias("is_risk"))


def page_classify_learned(pages: DataFrame, labels: DataFrame, model_path: str | None = None,
                          holdout: float = 0.2) -> tuple[DataFrame, BinaryMetrics]:
    """Train on the service's labels with URLs held out, report held-out metrics, and score every page.

    The model that scores the pages is the one the metrics describe: it never
    saw the held-out URLs. Reading terms from text is nearly all of the work, so
    each page's term counts are stored once, and training, metrics and scores
    start from them. The stored model holds every step from text to score.
    """
    counting = PipelineModel(stages=_term_counts("page_text"))
    counted = staged(counting.transform(labeled_pages(pages, labels)).select("file_url", "page_no", "label", "_tf"), "page_terms")
    held = holdout_flag(F.col("file_url"), holdout)
    model = train_page_classifier(counted.filter(F.col("label").isNotNull() & ~held))
    metrics = binary_metrics(score_pages(model, counted.filter(F.col("label").isNotNull() & held)))
    if model_path:
        PipelineModel(stages=[*counting.stages, *model.stages]).write().overwrite().save(model_path)
    return score_pages(model, counted).select("file_url", "page_no", "score", "is_risk"), metrics


def category_training_rows(mentions: DataFrame) -> DataFrame:
    """Distinct (description, canonical category) pairs of mentions that carry a canonical category."""
    return (mentions.select("risk_description", canonical_category("risk_category").alias("category"))
            .filter(F.col("category").isNotNull() & F.col("risk_description").isNotNull()).distinct())


def train_category_classifier(training: DataFrame, kind: str = "naive_bayes", max_iter: int = 50) -> PipelineModel:
    """Fit label indexing, text features and multinomial logistic regression.

    The returned model needs only ``risk_description``: label indexing is
    applied to the training rows alone, and the model ends by mapping the
    predicted index back to the category name in ``predicted``.
    """
    indexer = StringIndexer(inputCol="category", outputCol="_y", handleInvalid="skip").fit(training)
    fitted = Pipeline(stages=[*_text_features("risk_description"), _classifier(kind, max_iter)]).fit(
        indexer.transform(training))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return PipelineModel(stages=[*fitted.stages, to_name])


def predict_categories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("confidence", F.array_max(vector_to_array("probability")))


def risk_category_learned(mentions: DataFrame, model_path: str | None = None,
                          holdout: float = 0.2) -> tuple[DataFrame, float]:
    """Predict a canonical category for mentions whose category is missing or not canonical.

    Returns the predictions and the accuracy, on held-out distinct
    descriptions, of the same model that made them.
    """
    data = category_training_rows(mentions).withColumn(
        "_hold", holdout_flag(F.col("risk_description"), holdout)).cache()
    model = train_category_classifier(data.filter(~F.col("_hold")))
    held = predict_categories(model, data.filter("_hold"))
    acc = held.agg(F.avg((F.col("predicted") == F.col("category")).cast("double")).alias("a")).first()["a"]
    if model_path:
        model.write().overwrite().save(model_path)
    data.unpersist()
    unlabeled = (mentions.filter(canonical_category("risk_category").isNull() & F.col("risk_description").isNotNull())
                 .select("file_url", "risk_description").distinct())
    pred = predict_categories(model, unlabeled).select("file_url", "risk_description", "predicted", "confidence")
    return pred, float(acc or 0.0)
