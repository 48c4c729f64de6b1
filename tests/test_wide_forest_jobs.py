"""Every job of the classifier works without vectors over all values."""

from __future__ import annotations

import functools

import pytest
from pyspark.sql import functions as F

from viewpulse.ml import model as Mdl
from viewpulse.plans import classifier, modeling
from viewpulse.streaming import scores


@pytest.fixture(autouse=True)
def no_vectors(monkeypatch):
    monkeypatch.setattr(Mdl, "ForestSettings", functools.partial(Mdl.ForestSettings, max_cells=0, num_trees=4))
    monkeypatch.setattr(Mdl, "build_pipeline", None)


def test_every_clean_row_is_predicted(spark, sf0001):
    found = {r.row_no: r.prediction for r in classifier.top_video_model(spark, sf0001).collect()}
    assert found.keys() == {r.row_no for r in modeling.coerce_model_types(spark, sf0001).collect()}
    assert set(found.values()) <= {0.0, 1.0}


def test_scores_are_those_of_the_model(spark, sf0001):
    scored = {r.row_no: (r.prediction, float(r.probability > 0.5)) for r in classifier.score_videos(spark, sf0001).collect()}
    assert scored == {r.row_no: (r.prediction,) * 2 for r in classifier.top_video_model(spark, sf0001).collect()}


def test_accuracy_is_that_of_the_predictions(spark, sf0001):
    found = {r.measure: r.value for r in classifier.model_scores(spark, sf0001).collect()}
    right = classifier.top_video_model(spark, sf0001).groupBy("split").agg(F.avg((F.col("label") == F.col("prediction")).cast("int")).alias("share"))
    assert {f"accuracy_pct_{r.split}": pytest.approx(100 * r.share) for r in right.collect()}.items() <= found.items()


def test_messages_are_scored(spark, sf0001):
    rows = scores.stream_score_videos(spark, sf0001).collect()
    assert rows and len({(r.videoId, r.category) for r in rows}) == len(rows)
    assert all(r.prediction == float(r.probability > 0.5) for r in rows)


def test_a_crawl_is_learnt(spark, sf0001, scratch_dir):
    rows = classifier.retrain_from_crawl(spark, sf0001, f"{scratch_dir}/out")
    assert rows.count() == spark.read.parquet(f"{scratch_dir}/out/training_rows").count() > 0
    assert spark.read.parquet(f"{scratch_dir}/out/model/stages/*/levels").where("column = 'title_level'").count() > 0


def test_top_features_are_the_most_important(spark, sf0001):
    every = sorted((-r.importance, r.feature) for r in classifier.feature_importances(spark, sf0001).collect())
    assert [(-r.importance, r.feature) for r in classifier.top_features(spark, sf0001).collect()] == every[:20]
