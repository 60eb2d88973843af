"""Learned fills for missing catalog fields: title type and movie running time.

Both jobs train on the labelled rows of the same delivery, report quality on
a random held-out share of those rows, and predict the unlabelled rows. All
work runs in Spark (Spark ML for the classifier, grouped medians for the
running-time model), so training scales with the catalog.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import canonical_type, strip_whitespace
from marquee.session import new_run_dir
from marquee.sources.tables import read_table

log = logging.getLogger(__name__)

# Fields the type model reads. Free text (title, description, cast) carries
# no type signal and only adds noise to a hashed bag of words.
TYPE_TEXT_COLUMNS = ["duration", "listed_in", "rating"]


@dataclass
class TypeModelReport:
    model: PipelineModel
    model_path: str | None
    held_out_accuracy: float
    held_out_rows: int
    predictions: DataFrame


def _tagger(name: str):
    prefix = F.lit(f"{name}_")
    return lambda word: F.concat(prefix, word)


def _type_text():
    # Each word is tagged with its field's name ("duration_season",
    # "rating_pg") so that equal words from different fields stay different
    # features, and the text is the same in every session.
    parts = [F.concat_ws(" ", F.transform(
        F.filter(F.split(F.lower(F.coalesce(F.col(c), F.lit(""))), r"[^\p{L}]+"),
                 lambda w: w != ""),
        _tagger(c))) for c in TYPE_TEXT_COLUMNS]
    return F.concat_ws(" ", *parts)


def type_pipeline(features: int = 1 << 12) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\s+"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=features),
        LogisticRegression(maxIter=10, regParam=1e-3, featuresCol="features", labelCol="label"),
    ])


def train_type_classifier(spark: SparkSession, titles: DataFrame, model_path: str | None = None,
                          held_out: float = 0.2, seed: int = 7) -> TypeModelReport:
    """Learn 'Movie' / 'TV Show' from the other catalog fields and predict
    rows whose type is missing or unrecognised."""
    rows = titles.select("show_id", "source_file", canonical_type("type").alias("label_text"),
                         _type_text().alias("text"))
    labelled = rows.where(F.col("label_text").isNotNull())
    train, test = labelled.randomSplit([1 - held_out, held_out], seed)
    fitted = type_pipeline().fit(train)
    labels = fitted.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    scored = to_text.transform(fitted.transform(test))
    acc = scored.agg(F.avg((F.col("predicted_type") == F.col("label_text")).cast("double")).alias("a"),
                     F.count(F.lit(1)).alias("n")).first()
    if model_path:
        fitted.write().overwrite().save(model_path)
    unlabelled = rows.where(F.col("label_text").isNull())
    predictions = to_text.transform(fitted.transform(unlabelled)).select(
        "show_id", "source_file", "predicted_type")
    return TypeModelReport(fitted, model_path, float(acc["a"] or 0.0), int(acc["n"]), predictions)


def predict_types(titles: DataFrame, model_path: str) -> DataFrame:
    """Predict the type of rows whose type is missing or unrecognised with a
    model saved by ``train_type_classifier``; no retraining."""
    fitted = PipelineModel.load(model_path)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_type",
                            labels=fitted.stages[0].labels)
    rows = titles.select("show_id", "source_file", canonical_type("type").alias("label_text"),
                         _type_text().alias("text")).where(F.col("label_text").isNull())
    return to_text.transform(fitted.transform(rows)).select(
        "show_id", "source_file", "predicted_type")


@dataclass
class DurationModelReport:
    key: list[str]
    held_out_mae: float
    baseline_mae: float
    held_out_rows: int
    predictions: DataFrame


DURATION_LABEL = r"^([0-9]+) min\z"


def _movie_rows(titles: DataFrame) -> DataFrame:
    genre = F.element_at(F.transform(F.split(F.coalesce("listed_in", F.lit("")), ","),
                                     lambda g: strip_whitespace(g)), 1)
    minutes = F.when(F.col("duration").rlike(DURATION_LABEL),
                     F.regexp_extract("duration", DURATION_LABEL, 1).try_cast("double"))
    return (titles.where(F.lower(strip_whitespace("type")) == "movie")
            .select("show_id", "source_file", minutes.alias("minutes"),
                    F.coalesce(genre, F.lit("")).alias("genre"),
                    F.coalesce("rating", F.lit("")).alias("rating"),
                    F.coalesce(strip_whitespace("country"), F.lit("")).alias("country")))


# Keys the running-time model may condition on; none means the overall median.
CANDIDATE_KEYS = (["genre"], ["rating"], ["country"], ["genre", "rating"])


def _median(col: str) -> F.Column:
    return F.percentile_approx(col, 0.5, 10000).cast("double")


def _fit_medians(train: DataFrame, key: list[str], overall: float, prior_rows: float) -> DataFrame:
    """Each key's median, drawn towards the overall one as if ``prior_rows``
    more rows had that value."""
    blended = (F.col("n") * F.col("own") + F.lit(prior_rows * overall)) / (F.col("n") + prior_rows)
    return (train.groupBy(*key).agg(_median("minutes").alias("own"), F.count(F.lit(1)).alias("n"))
            .select(*key, blended.alias("pred")))


def _predict(rows: DataFrame, key: list[str], medians: DataFrame | None, fallback: float) -> DataFrame:
    if not key or medians is None:
        return rows.withColumn("pred", F.lit(fallback))
    return (rows.join(medians, key, "left")
            .withColumn("pred", F.coalesce(F.col("pred"), F.lit(fallback))))


def _mae(scored: DataFrame) -> float:
    return float(scored.agg(F.avg(F.abs(F.col("pred") - F.col("minutes")))).first()[0] or 0.0)


def train_duration_imputer(titles: DataFrame, held_out: float = 0.2, seed: int = 11,
                           prior_rows: float = 10.0) -> DurationModelReport:
    """Estimate movie running times that are missing or unreadable.

    The model is a conditional median: the median running time of the
    training rows that share a key (first genre, rating, country, or none),
    drawn towards the overall median the fewer they are. Medians minimise the
    absolute error. The key is chosen on a validation share of the training
    rows; quality is then measured once on the held-out rows against always
    predicting the training median.
    """
    rows = _movie_rows(titles)
    # Training reads the labelled rows several times (splits, candidate keys,
    # evaluation); they are kept for the duration of training only.
    labelled = rows.where(F.col("minutes").isNotNull()).persist()
    try:
        train, test = labelled.randomSplit([1 - held_out, held_out], seed)
        fit, valid = train.randomSplit([0.8, 0.2], seed + 1)
        overall_fit = float(fit.agg(_median("minutes")).first()[0])
        # Score every candidate key on the validation rows in one job.
        scored_keys = [_predict(valid, [], None, overall_fit).withColumn("key", F.lit(""))]
        for key in CANDIDATE_KEYS:
            scored_keys.append(_predict(valid, key, _fit_medians(fit, key, overall_fit, prior_rows), overall_fit)
                               .withColumn("key", F.lit(",".join(key))))
        errors = scored_keys[0].select("key", "pred", "minutes")
        for part in scored_keys[1:]:
            errors = errors.unionByName(part.select("key", "pred", "minutes"))
        by_key = {r.key: r.mae for r in errors.groupBy("key").agg(
            F.avg(F.abs(F.col("pred") - F.col("minutes"))).alias("mae")).collect()}
        best_name = min(by_key, key=lambda k: (by_key[k], k != ""))
        best_key = best_name.split(",") if best_name else []
        overall = float(train.agg(_median("minutes")).first()[0])
        medians = _fit_medians(train, best_key, overall, prior_rows) if best_key else None
        scored = _predict(test, best_key, medians, overall)
        model_mae = _mae(scored)
        baseline_mae = _mae(test.withColumn("pred", F.lit(overall)))
        n = scored.count()
    finally:
        labelled.unpersist()
    predictions = _predict(rows.where(F.col("minutes").isNull()), best_key, medians, overall).select(
        "show_id", "source_file", F.col("pred").alias("predicted_minutes"))
    return DurationModelReport(best_key, model_mae, baseline_mae, n, predictions)


def save_quality(spark: SparkSession, out_path: str, **figures: float) -> None:
    """Log a model's held-out figures and keep them as a one-row table."""
    log.info("model quality: %s", figures)
    (spark.createDataFrame([tuple(map(float, figures.values()))], ", ".join(f"{name} double" for name in figures))
     .coalesce(1).write.mode("errorifexists").parquet(out_path))


# ---------------------------------------------------------------------------
# Runners over a warehouse folder.

def type_classifier_job(spark: SparkSession, base: str) -> DataFrame:
    report = train_type_classifier(spark, read_table(spark, base, "titles"),
                                   model_path=new_run_dir(spark, "type-model"))
    save_quality(spark, new_run_dir(spark, "type-model-quality"), held_out_accuracy=report.held_out_accuracy,
                 held_out_rows=report.held_out_rows)
    return report.predictions


def duration_imputer_job(spark: SparkSession, base: str) -> DataFrame:
    report = train_duration_imputer(read_table(spark, base, "titles"))
    save_quality(spark, new_run_dir(spark, "duration-model-quality"), held_out_mae=report.held_out_mae,
                 baseline_mae=report.baseline_mae, held_out_rows=report.held_out_rows)
    return report.predictions
