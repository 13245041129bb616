"""The website's patient pages: one stored record per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitreo.operators.patient_pages import PatientPages, patient_records
from vitreo.session import run_dir
from vitreo.sources.tables import read_table


def patient_page_records(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """Write one nested record per patient (demographics, diagnoses, each eye's findings and photos), and list them."""
    pages = PatientPages(spark, f"{work_root or run_dir(spark, 'patient_pages')}/records")
    pages.write(patient_records(*(read_table(spark, data_dir, t) for t in ("exam_records", "fundus_images", "diagnosis_codes"))))
    return pages.read()
