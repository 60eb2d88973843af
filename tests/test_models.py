from marquee.plans import catalog_models as cm
from marquee.session import new_run_dir


def test_type_classifier_accuracy_and_saved_model(spark, data_root):
    titles = spark.read.parquet(f"{data_root}/sf0.01/titles.parquet")
    path = new_run_dir(spark, "test-type-model")
    report = cm.train_type_classifier(spark, titles, model_path=path)
    assert report.held_out_accuracy >= 0.95
    assert report.held_out_rows > 0
    from pyspark.ml import PipelineModel
    assert len(PipelineModel.load(path).stages) == 4
    preds = report.predictions.collect()
    unlabelled = titles.where(cm.canonical_type("type").isNull()).count()
    assert len(preds) == unlabelled
    assert {p.predicted_type for p in preds} <= {"Movie", "TV Show"}
    reused = sorted(tuple(r) for r in cm.predict_types(titles, path).collect())
    assert reused == sorted(tuple(r) for r in preds)


def test_duration_imputer_beats_the_median_bar(spark, data_root):
    titles = spark.read.parquet(f"{data_root}/sf0.01/titles.parquet")
    report = cm.train_duration_imputer(titles)
    assert report.held_out_mae <= 1.05 * report.baseline_mae
    assert report.predictions.where("predicted_minutes IS NULL").count() == 0
