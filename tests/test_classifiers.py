"""Laws of the trained classifiers: one split for all, better than guessing, and settings chosen by their own scores."""

from types import SimpleNamespace

import pytest

from vitreo.operators.classifiers import eligible_rows, load_with_classes
from vitreo.plans import classifier_jobs as clj
from vitreo.sources.tables import class_list, read_table


@pytest.fixture(scope="module")
def eligible(spark, sf001):
    return eligible_rows(read_table(spark, sf001, "image_embeddings"), class_list(spark, sf001)).cache()


def test_every_kind_beats_the_most_frequent_class(spark, sf001, eligible, tmp_path):
    found = clj.train_classifiers(spark, sf001, str(tmp_path)).collect()
    assert sorted(r.model_kind for r in found) == ["gradient_boosted_trees", "logistic_regression", "random_forest"]
    assert len({(r.train_rows, r.test_rows) for r in found}) == 1 and found[0].train_rows + found[0].test_rows == eligible.count()
    split, _ = clj._eligible(spark, sf001)
    rows = split.select("patient", "label", "is_test").collect()
    sides = {p: {r.is_test for r in rows if r.patient == p} for p in {r.patient for r in rows}}
    assert all(len(s) == 1 for s in sides.values()) and 0.15 <= sum(s == {True} for s in sides.values()) / len(sides) <= 0.25
    train = [r.label for r in rows if not r.is_test]
    usual = max(set(train), key=train.count)
    guessed = sum(r.label == usual for r in rows if r.is_test) / found[0].test_rows
    assert all(r.accuracy > guessed for r in found)


def test_text_helps_on_the_same_rows(spark, sf001):
    found = {r.variant: r for r in clj.text_ablation(spark, sf001).collect()}
    assert set(found) == {"image_only", "image_text"} and len({r.test_rows for r in found.values()}) == 1
    assert all(0 <= r.macro_f1 <= 1 and 0 <= r.accuracy <= 1 for r in found.values())
    assert found["image_text"].accuracy >= found["image_only"].accuracy  # these keywords name the diagnosis


def test_the_best_setting_is_chosen_and_saved(spark, sf001, tmp_path):
    found = clj.cv_tuning(spark, sf001, str(tmp_path)).collect()
    assert [(r.model_kind, r.params) for r in found] == [
        *[("logistic_regression", f"regularisation={v}") for v in ("0", "0.01", "0.1")],
        *[("random_forest", f"trees={t},depth={d}") for t in (20, 50) for d in (5, 10)]]
    for kind in {r.model_kind for r in found}:
        own = [r for r in found if r.model_kind == kind]
        assert [r.params for r in own if r.chosen] == [max(own, key=lambda r: r.mean_accuracy).params]
        assert load_with_classes(spark, f"{tmp_path}/{kind}")[1] == class_list(spark, sf001)


def test_forest_importances_sum_to_one(spark, sf001):
    found = clj.feature_importances(spark, sf001).collect()
    assert sorted(r.position for r in found) == list(range(128)) and min(r.importance for r in found) >= 0
    assert sum(r.importance for r in found) == pytest.approx(1, abs=1e-6)


class Fitted(Exception):
    """Ends a job where its first fit begins."""


@pytest.mark.parametrize("job", [clj.train_classifiers, clj.cv_tuning, clj.feature_importances, clj.text_ablation])
def test_a_small_table_is_fitted_in_one_task(spark, sf001, monkeypatch, job):
    parts = []

    def fit(rows, *_):
        parts.append(rows.rdd.getNumPartitions())
        raise Fitted

    monkeypatch.setattr(clj.CL, "estimator", lambda kind: SimpleNamespace(fit=fit))
    monkeypatch.setattr(clj.CL, "cross_validate", fit)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        with pytest.raises(Fitted):
            job(spark, sf001)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert parts == [1]
