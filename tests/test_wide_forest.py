"""The forest for text columns with very many values, against plain Python and MLlib's."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from viewpulse.ml import model as Mdl
from viewpulse.ml import wide_forest
from viewpulse.plans import classifier, modeling

WIDE = Mdl.ForestSettings(max_cells=0, num_trees=4)
LEVELS = [f"{c}_level" for c in Mdl.LEVEL_COLUMNS]


def made_up_frame(spark, n: int, label):
    """Rows with a title of their own; ``label`` decides by comments and channel."""
    draw, rows = random.Random(7), []
    for i in range(n):
        comments, channel = draw.randint(0, 999), draw.randint(0, 5)
        rows.append((i, f"v{i}", float(i % 7), 1.0, 0.0, float(comments), f"=title {i}", None if i % 3 else "=", f"=c{channel}", "=k", f"=day {i % 50}", float(label(comments, channel))))
    ddl = "row_no long, videoId string, " + ", ".join(f"{c} double" for c in Mdl.NUMERIC_FEATURES) + ", " + ", ".join(f"{c} string" for c in LEVELS)
    return spark.createDataFrame(rows, f"{ddl}, label double").withColumn("split", modeling.split_side())


def test_memory_does_not_grow_with_rows_times_values(spark, monkeypatch):
    """9,000 training rows with as many titles would be more than 80 million numbers."""
    monkeypatch.setattr(Mdl, "build_pipeline", None)
    frame = made_up_frame(spark, 12_000, lambda comments, channel: comments >= 700)
    trained = Mdl.train(frame, Mdl.ForestSettings())
    test = trained.predictions.where("split = 'test'")
    assert test.where("label = prediction").count() > 0.98 * test.count()
    found = {r.feature: r.importance for r in Mdl.importances(spark, trained.model).collect()}
    titles = frame.where("split = 'train'").select(F.concat(F.lit("title_dum_"), F.expr("substring(title_level, 2)"))).collect()
    assert {t[0] for t in titles} == {f for f in found if f.startswith("title_dum_")}
    assert {"description_dum_", "category_dum_k", *Mdl.NUMERIC_FEATURES} < set(found)
    assert sum(found.values()) == pytest.approx(1) and max(found, key=found.get) == "commentCount"


def test_splits_have_the_greatest_gain_of_all(spark):
    frame = made_up_frame(spark, 150, lambda comments, channel: channel == 2 or comments > 900)
    forest = Mdl.fit(frame, WIDE).stages[-1]
    draws = [wide_forest.times_drawn(["videoId", "row_no"], WIDE.seed, t).alias(f"drawn_{t}") for t in range(WIDE.num_trees)]
    rows = [r.asDict() for r in frame.where("split = 'train'").select("*", *draws).collect()]

    def impurity(part, drawn):
        n, ones = sum(r[drawn] for r in part), sum(r[drawn] for r in part if r["label"])
        return 2 * ones * (n - ones) / n if n else 0

    def check(node, part, drawn, depth):
        assert (node["rows"], node["positives"]) == (sum(r[drawn] for r in part), sum(r[drawn] for r in part if r["label"]))
        sides = [lambda r, c=c, v=v: r[c] == v for c in LEVELS for v in {r[c] for r in rows} - {None}]
        sides += [lambda r, c=c, v=v: r[c] < v for c in Mdl.NUMERIC_FEATURES for v in {r[c] for r in rows}]
        gains = [impurity(part, drawn) - impurity([r for r in part if s(r)], drawn) - impurity([r for r in part if not s(r)], drawn) for s in sides]
        if depth == WIDE.max_depth or max(gains) < 1e-9:
            assert "split" not in node
            return
        assert node["gain"] * node["rows"] == pytest.approx(max(gains))
        split = node["split"]
        left = [r for r in part if (r[split["column"]] == split["value"] if "value" in split else r[split["column"]] < split["below"])]
        check(node["left"], left, drawn, depth + 1)
        check(node["right"], [r for r in part if r not in left], drawn, depth + 1)

    for t, tree in enumerate(forest.trees):
        check(tree, rows, f"drawn_{t}", 0)
    assert {n["split"]["column"] for tree in forest.trees for n in wide_forest.inner_nodes(tree)} >= {"channelTitle_level", "commentCount"}


def test_samples_are_poisson(spark):
    drawn = wide_forest.times_drawn(["id"], 0, 3)
    n, mean, variance, none = spark.range(40_000).select(drawn.alias("d")).agg(F.count("*"), F.avg("d"), F.variance("d"), F.avg((F.col("d") == 0).cast("int"))).first()
    assert (mean, variance, none) == (pytest.approx(1, abs=0.03), pytest.approx(1, abs=0.05), pytest.approx(0.3679, abs=0.01))


def test_saved_forest_scores_alike_whatever_the_partitions(spark, sf001, scratch_dir):
    frame = classifier.training_frame(spark, sf001, WIDE)
    model = Mdl.fit(frame.repartition(7, F.rand(1)), WIDE)
    model.write().save(f"{scratch_dir}/model")
    loaded = PipelineModel.load(f"{scratch_dir}/model")
    assert loaded.stages[-1].trees == model.stages[-1].trees == Mdl.fit(frame, WIDE).stages[-1].trees
    scored = [Mdl.scored(m.transform(frame)) for m in (model, loaded)]
    assert scored[0].exceptAll(scored[1]).isEmpty() and scored[1].count() == frame.count()
    names = {r.feature for r in Mdl.importances(spark, loaded).collect()}
    assert names == {r.feature for r in Mdl.importances(spark, Mdl.fit(frame, Mdl.ForestSettings())).collect()}


def test_one_label_is_predicted_everywhere(spark):
    for label in (0.0, 1.0):
        trained = Mdl.train(made_up_frame(spark, 40, lambda *_: label), WIDE)
        assert {r.prediction for r in trained.predictions.collect()} == {label}
        assert {r.importance for r in Mdl.importances(spark, trained.model).collect()} == {0.0}
