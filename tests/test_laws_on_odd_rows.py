"""Output laws of queries without reference SQL, on the small copy with NULLs, repeats and repeated keys."""

import os
import tempfile

import numpy as np
import pytest
from vitreo.plans import intake_jobs as ij
from vitreo.plans import text_jobs as tj
from vitreo.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return path


def rows_in(spark, d, table):
    return read_table(spark, d, table).count()


def test_intake_and_text_laws(spark, odd):
    assert sum(r["posts"] for r in ij.submission_retry_dedupe(spark, odd).collect()) == rows_in(spark, odd, "submissions")
    assert ij.prediction_request_triage(spark, odd).count() == rows_in(spark, odd, "prediction_requests")
    keys = [r["key"] for r in ij.prediction_upload_store(spark, odd).collect()]
    assert len(keys) == len(set(keys))
    assert ij.exam_intake_validation(spark, odd, tempfile.mkdtemp()).count() == rows_in(spark, odd, "exam_records")
    for r in tj.keyword_frequencies(spark, odd).collect():
        assert r["phrase"] and r["phrase"] == r["phrase"].strip() and r["phrase"] == r["phrase"].lower()
