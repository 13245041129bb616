"""Queries without reference SQL, checked against plain-Python computations over the same tables."""

import math
import re
import tempfile
import unicodedata
from collections import Counter

import duckdb
import numpy as np

from vitreo.plans import cohort_reports as cr
from vitreo.plans import intake_jobs as ij

INT = r"^([+-]?[0-9]+)(\.[0-9]+)?$"
LIST = r"^\[" + ",".join([r" *([0-9]+) *"] * 8) + r"\]$"
BANDS = [(0, 20, "0-20"), (21, 30, "21-30"), (31, 40, "31-40"), (41, 50, "41-50"), (51, 60, "51-60"),
         (61, 70, "61-70"), (71, 80, "71-80")]


def cast(v):
    m = re.match(INT, v.strip(" ")) if v is not None else None
    return int(m.group(1)) if m and -2 ** 31 <= int(m.group(1)) < 2 ** 31 else None


def band(a):
    return next((label for lo, hi, label in BANDS if a is not None and lo <= a <= hi), "81+")


def exam_rows(data_dir):
    return duckdb.connect().execute(
        f"select id, patient_age, patient_sex, n, d, g, c, a, h, m, o, labels, filename, left_fundus, "
        f"left_keywords, right_keywords from '{data_dir}/exam_records.parquet'").fetchall()


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {}
    for r in exam_rows(sf001):
        if r[0] is not None:
            exact.setdefault(band(cast(r[1])), set()).add(r[0])
    got = {r["age_group"]: r["approx_patients"] for r in cr.approx_distinct_patients_by_band(spark, sf001).collect()}
    assert set(got) >= set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)


def test_age_quartiles_within_one_percent_of_rank(spark, sf001):
    rows = exam_rows(sf001)
    for r in cr.age_quantiles_by_label(spark, sf001).collect():
        i = "NDGCAHMO".index(r["label"])
        ages = sorted(a for a, f in ((cast(x[1]), cast(x[3 + i])) for x in rows) if f == 1 and a is not None
                      and 0 <= a <= 120)
        assert r["positives"] == len(ages)
        for q, val in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            rank = math.ceil(q * len(ages))
            lo, hi = np.searchsorted(ages, val, "left") + 1, np.searchsorted(ages, val, "right")
            assert lo <= rank <= hi or min(abs(lo - rank), abs(hi - rank)) <= 0.01 * len(ages)


def safe(name):
    name = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii").replace("/", " ")
    return re.sub(r"[^A-Za-z0-9_.-]", "", "_".join(name.split())).strip("._")


def test_prediction_upload_store(spark, sf001):
    store = {}
    for name, img, t in duckdb.connect().execute(
            f"select upload_name, image, requested_at from '{sf001}/prediction_requests.parquet'").fetchall():
        if not name or img is None or len(img) == 0 or not safe(name):
            continue
        entry = store.setdefault(safe(name), [0, None, None])
        entry[0] += 1
        if entry[2] is None or t > entry[2]:
            entry[1], entry[2] = bytes(img), t
    got = {r["key"]: (r["uploads"], bytes(r["content"])) for r in ij.prediction_upload_store(spark, sf001).collect()}
    assert got == {k: (v[0], v[1]) for k, v in store.items()}


def test_exam_intake_validation(spark, sf001):
    want = Counter()
    for r in exam_rows(sf001):
        reasons = []
        if r[0] is None or r[0].strip(" ") == "":
            reasons.append("id_missing")
        a = cast(r[1])
        if a is None or not 0 <= a <= 120:
            reasons.append("age_invalid")
        if r[2] is None or r[2].strip(" ").lower() not in ("male", "female"):
            reasons.append("sex_invalid")
        flags = [cast(x) for x in r[3:11]]
        if any(f not in (0, 1) for f in flags):
            reasons.append("flag_invalid")
        m = re.match(LIST, r[11].strip(" ")) if r[11] is not None else None
        if not m or any(int(m.group(i + 1)) != flags[i] for i in range(8)):
            reasons.append("labels_mismatch")
        if (r[14] if r[12] == r[13] else r[15]) is None:
            reasons.append("keywords_missing")
        want[tuple(reasons)] += 1
    got = Counter(tuple(r["reasons"]) for r in ij.exam_intake_validation(spark, sf001, tempfile.mkdtemp()).collect())
    assert got == want
