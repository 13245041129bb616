"""Patient records against a plain loop, and the files that a lookup reads."""

import re

from rows import exam, exam_frame
from vitreo.operators.cohort import typed_exams
from vitreo.operators.patient_pages import PatientPages, patient_records
from vitreo.plans.patient_page_job import patient_page_records
from vitreo.sources.tables import read_table


def test_records_equal_a_plain_loop(spark, sf0001, tmp_path):
    found = {r.id: r for r in patient_page_records(spark, sf0001, str(tmp_path)).collect()}
    exams = typed_exams(read_table(spark, sf0001, "exam_records")).where("id IS NOT NULL").collect()
    names = {r.code: r["name"] for r in read_table(spark, sf0001, "diagnosis_codes").orderBy("position").collect()}
    photos = [r.path for r in read_table(spark, sf0001, "fundus_images").select("path").collect()]
    assert set(found) == {r.id for r in exams}
    for patient, record in found.items():
        own = [r for r in exams if r.id == patient]
        last = [r for r in own if r.loaded_at == max(o.loaded_at for o in own)]
        assert (record.age, record.sex, record.diagnoses) in [
            (r.age, r.patient_sex, [n for c, n in names.items() if r[f"dx_{c.lower()}"] == 1]) for r in last]
        assert [e.filename for e in record.eyes] == sorted({r.filename for r in own})
        for eye in record.eyes:
            rows = [r for r in own if r.filename == eye.filename]
            newest = [r for r in rows if r.loaded_at == max(o.loaded_at for o in rows)]
            assert (eye.keywords, eye.exam_time) in [
                (r.left_keywords if r.filename == r.left_fundus else r.right_keywords, r.exam_time) for r in newest]
            assert eye.image_paths == sorted(p for p in photos if p.split("/")[-1] == eye.filename)
    assert any(e.image_paths for r in found.values() for e in r.eyes)


def test_a_lookup_reads_one_folder(spark, tmp_path):
    exams = exam_frame(spark, [exam(str(i), eye=eye) for i in range(300) for eye in ("left", "right")] * 2)
    photos = spark.createDataFrame([("/a/7_left.png",), ("/a/b/7_left.png",), ("/a/x7_left.png",)], "path string")
    codes = spark.createDataFrame([("N", 0, "normal")], "code string, position long, name string")
    pages = PatientPages(spark, str(tmp_path / "pages"), buckets=16)
    pages.write(patient_records(exams, photos, codes))
    pages.write(patient_records(exams.where("id < 200"), photos, codes))  # replaces all of it
    assert pages.read().count() == 200
    (record,) = pages.lookup("7").collect()
    assert [e.image_paths for e in record.eyes] == [["/a/7_left.png", "/a/b/7_left.png"], []] and record.diagnoses == []
    assert pages.lookup("250").collect() == [] == pages.lookup("x").collect()
    plan = pages.lookup("7")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*id_bucket", plan) and re.search(r"PushedFilters: \[[^]]*EqualTo\(id,7\)", plan)
    folders = [p for p in (tmp_path / "pages").glob("id_bucket=*")]
    assert len(folders) == 16 and all(len(list(f.glob("*.parquet"))) == 1 for f in folders)
