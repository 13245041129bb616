"""Risk models against brute force, classifier laws, the summary store and the current exam table."""

import tempfile

import numpy as np
import pytest
from pyspark import AccumulatorParam, TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from rows import exam, exam_frame
from vitreo.operators import cohort as C
from vitreo.operators import risk_models as R
from vitreo.operators.incremental import apply_batch
from vitreo.operators.upsert import CurrentExamTable
from vitreo.plans import classifier_jobs, model_jobs
from vitreo.sources.store import ParquetStore
from vitreo.sources.tables import read_exam_csv, read_table


def test_risk_model_auc_and_weighted_fit(spark, sf0001):
    typed = C.typed_exams(read_table(spark, sf0001, "exam_records"))
    report = {r["label"]: r for r in model_jobs.label_risk_models(spark, sf0001, tempfile.mkdtemp()).collect()}
    indexer = StringIndexer(inputCol="patient_sex", outputCol="sex_index", stringOrderType="frequencyDesc",
                            handleInvalid="keep").fit(typed.select("patient_sex"))
    index = R.sex_index_from_groups(R.binomial_groups(typed)).filter("patient_sex IS NOT NULL").orderBy("sex_index").collect()
    assert [r["patient_sex"] for r in index] == indexer.labels
    model_rows = VectorAssembler(inputCols=["age", "sex_index"], outputCol="features").transform(
        indexer.transform(typed.filter("age IS NOT NULL")))
    pdf = model_rows.select("age", "sex_index", *C.DX).toPandas()
    for code in ("C", "D"):
        dx = "dx_" + code.lower()
        m = pdf[pdf[dx].isin([0, 1])]
        r = report[code]
        s = r["intercept"] + r["coef_age"] * m["age"] + r["coef_sex"] * m["sex_index"]
        pos, neg = s[m[dx] == 1].to_numpy(), s[m[dx] == 0].to_numpy()
        auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
        assert abs(auc - r["auc"]) < 1e-9 and r["rows_used"] == len(m)
    # The weighted binomial fit reproduces the fit on the raw rows.
    rows = model_rows.filter(F.col("dx_c").isin(0, 1)).withColumn("y", F.col("dx_c").cast("double"))
    raw = LogisticRegression(maxIter=10, regParam=0.0, labelCol="y").fit(rows)
    assert abs(raw.intercept - report["C"]["intercept"]) < 1e-6
    assert np.allclose(raw.coefficients.toArray(), [report["C"]["coef_age"], report["C"]["coef_sex"]], atol=1e-6)


def test_classifiers_beat_majority_and_split_is_consistent(spark, sf001):
    out = {r["model_kind"]: r for r in classifier_jobs.train_classifiers(
        spark, sf001, tempfile.mkdtemp(), kinds=("logistic_regression", "random_forest")).collect()}
    split, _ = classifier_jobs._eligible(spark, sf001)
    total = split.count()
    tests = split.filter("is_test")
    majority = split.filter(~F.col("is_test")).groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    baseline = tests.filter(F.col("label") == majority).count() / tests.count()
    patients = split.select("patient").distinct().count()
    test_patients = tests.select("patient").distinct().count()
    assert 0.15 <= test_patients / patients <= 0.25
    assert split.groupBy("patient").agg(F.countDistinct("is_test").alias("n")).filter("n > 1").count() == 0
    for r in out.values():
        assert r["train_rows"] + r["test_rows"] == total
        assert r["accuracy"] > baseline


def test_parquet_store_replaces_tables(spark):
    store = ParquetStore(spark, tempfile.mkdtemp())
    store.replace("t", spark.createDataFrame([(1,)], "a int"))
    store.replace("t", spark.createDataFrame([(2,), (3,)], "a int"))
    assert sorted(r[0] for r in store.read("t").collect()) == [2, 3]
    again = ParquetStore(spark, store.root)
    assert again.read("t").count() == 2


def test_exam_csv_reads_all_text(spark):
    folder = tempfile.mkdtemp()
    path = f"{folder}/export.csv"
    with open(path, "w") as fh:
        fh.write("id,patient_age,patient_sex,left_fundus,right_fundus,left_keywords,right_keywords,"
                 "n,d,g,c,a,h,m,o,labels,filename,exam_time,loaded_at\n")
        fh.write('007, 69.7 ,Female,7_left.png,7_right.png,"cataract，drusen",normal,0,0,0,1,0,0,0,0,'
                 '"[0,0,0,1,0,0,0,0]",7_left.png,2024-01-01T00:00:00Z,2024-01-02T00:00:00Z\n')
    row = read_exam_csv(spark, path).first()
    assert row["id"] == "007" and row["patient_age"] == " 69.7 " and row["left_keywords"] == "cataract，drusen"
    assert C.typed_exams(read_exam_csv(spark, path)).first()["age"] == 69


def test_current_table_laws(spark):
    rows = [exam("1", "30", loaded=1), exam("1", "31", loaded=5), exam("2", "40", loaded=2), exam("2", "40", loaded=2),
            exam("17", "50", loaded=3), exam("17", "51", loaded=4, eye="right"), exam(None, "60", loaded=1)]
    df = exam_frame(spark, rows)

    def build(batches):
        table = CurrentExamTable(spark, tempfile.mkdtemp() + "/t", buckets=4)
        for b in batches:
            table.merge(exam_frame(spark, b))
        return sorted(tuple(r) for r in table.read().collect())

    all_at_once = build([rows])
    assert build([rows[3:], rows[:3]]) == all_at_once
    assert build([rows[:2], rows[2:], rows[2:]]) == all_at_once
    ages = {(r[0], r[16]): r[1] for r in all_at_once}
    assert ages[("1", "1_left.png")] == "31" and len(all_at_once) == 4
    assert df.count() == 7


def test_incremental_summaries_do_not_depend_on_batch_split(spark, sf0001):
    from vitreo.plans import statistics_job

    def run(months):
        out = statistics_job.cohort_summary_incremental(spark, sf0001, tempfile.mkdtemp(), months=months)
        return sorted((r["summary"], str(r["group_value"]), r["measure"], r["value"]) for r in out.collect())

    assert run(3) == run(24)


def test_failed_batch_can_run_again(spark):
    batches = [exam_frame(spark, [exam("1", "30", "Male", {"c": "1"}), exam("2", "40", "Female")]),
               exam_frame(spark, [exam("2", "45", "Female", {"c": "1"}, loaded=5), exam("3", "50", "Female", {"d": None}, loaded=5)])]

    class StoppedStore(ParquetStore):
        def replace(self, table, df, partitions=1):
            raise OSError("stopped after the merge")

    def run(fail):
        folder = tempfile.mkdtemp()
        table, store = CurrentExamTable(spark, f"{folder}/t", buckets=4), ParquetStore(spark, f"{folder}/s")
        for batch in batches:
            if fail:
                with pytest.raises(OSError):
                    apply_batch(table, StoppedStore(spark, f"{folder}/s"), batch)
            apply_batch(table, store, batch)
        return {name: sorted(map(str, store.read(name).collect())) for name in (
            "distinct_patients_by_sex", "distinct_diagnosis_by_sex", "diagnosis_by_age_group", "distinct_diagnosis_by_age_group")}

    clean = run(fail=False)
    assert run(fail=True) == clean
    assert clean["distinct_patients_by_sex"] == ["Row(patient_sex='Female', count=2)", "Row(patient_sex='Male', count=1)"]


def test_saved_models_score_like_fitted_ones(spark, sf0001):
    from vitreo.operators import classifiers as CL

    folder = tempfile.mkdtemp()
    split, classes = classifier_jobs._eligible(spark, sf0001)
    data = CL.features(split, len(classes))
    model = CL.estimator("logistic_regression").fit(data)
    CL.save_with_classes(spark, model, classes, folder)
    loaded, loaded_classes = CL.load_with_classes(spark, folder)
    assert loaded_classes == classes
    direct = sorted((r["filename"], r["class_name"]) for r in CL.score(model, split, classes).collect())
    again = sorted((r["filename"], r["class_name"]) for r in CL.score(loaded, split, loaded_classes).collect())
    assert direct == again

    typed = C.typed_exams(read_table(spark, sf0001, "exam_records"))
    _, index, models = model_jobs.train_risk_models(spark, sf0001, folder + "/risk")
    a = sorted(map(tuple, R.score_rows(typed, index, models).collect()))
    b = sorted(map(tuple, model_jobs.label_model_scores(spark, sf0001, folder + "/risk").collect()))
    assert a == b and len(a) > 0


def test_risk_models_of_many_sex_texts_and_an_unused_flag(spark):
    many = spark.range(105_000).selectExpr(
        "CAST(id AS STRING) AS id", "'f' AS filename", "CAST(30 + id % 40 AS INT) AS age", "concat('typed ', id) AS patient_sex",
        "CAST(NULL AS INT) AS dx_n", *[f"CAST(id % 3 = 0 AS INT) AS {dx}" for dx in C.DX[1:]])
    groups = R.binomial_groups(many)
    index = R.sex_index_from_groups(groups)
    assert index.agg(F.min("sex_index"), F.max("sex_index"), F.countDistinct("sex_index")).first()[:] == (0, 104_999, 105_000)
    few = groups.filter("patient_sex < 'typed 101'")
    indexed = R.with_sex_index(few, index)
    report = {r["label"]: r for r in R.model_report(indexed, R.fit_label_models(indexed)).collect()}
    assert len(report) == 8 and report["N"]["rows_used"] == 0 and report["N"]["intercept"] is None
    assert report["N"]["auc"] is None and 0 <= report["D"]["auc"] <= 1


def test_no_task_of_a_fit_holds_several_parts_of_the_groups(spark):
    class Listed(AccumulatorParam):
        def zero(self, value):
            return []

        def addInPlace(self, some, others):
            return some + others

    tasks = spark.sparkContext.accumulator([], Listed())

    def noted(batches):
        tasks.add([TaskContext.get().taskAttemptId()])
        yield from batches

    groups = spark.createDataFrame([("N", 20 + i, float(i % 2), 3 + i % 5, 4) for i in range(40)],
                                   "label string, age int, sex_index double, pos long, neg long")
    parts = groups.repartition(4)
    R.fit_label_models(parts.mapInPandas(noted, parts.schema)).collect()
    assert len(tasks.value) == len(set(tasks.value)) >= 4
