"""Learning jobs over the cohort: per-diagnosis risk models, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitreo.operators import cohort as C
from vitreo.operators import risk_models as R
from vitreo.session import run_dir
from vitreo.sources.tables import read_table


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.typed_exams(read_table(spark, data_dir, "exam_records"))


def train_risk_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Index the sex values and fit the eight label models; save both under ``model_dir`` when given.

    Returns the indexed binomial groups, the sex index and the models.
    """
    raw_groups = R.binomial_groups(_typed(spark, data_dir)).cache()
    index = R.sex_index_from_groups(raw_groups).cache()
    groups = R.with_sex_index(raw_groups, index)
    models = R.fit_label_models(groups)
    if model_dir:
        R.save_models(models, index, model_dir)
    return groups, index, models


def label_risk_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit one age-and-sex logistic model per diagnosis; report rows, in-sample AUC and parameters.

    The models are saved only when ``model_dir`` is given.
    """
    groups, _, models = train_risk_models(spark, data_dir, model_dir)
    return R.model_report(groups, models)


def label_model_scores(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every usable exam row with its diagnosis's saved model.

    ``model_dir`` names models saved before; they are used as they are. Without it, models are
    fitted on the exam rows and saved to a folder of this run first.
    """
    if model_dir is None:
        model_dir = run_dir(spark, "risk_models")
        train_risk_models(spark, data_dir, model_dir)
    models, index = R.load_models(spark, model_dir)
    return R.score_rows(_typed(spark, data_dir), index, models)
