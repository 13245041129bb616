"""The label-list text (``[0,0,0,1,0,0,0,0]``) parsed into eight flags and checked against the flag columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitreo.functions.cohort import FLAGS

_INT = r" *([0-9]+) *"
LABEL_LIST_PATTERN = r"^\[" + ",".join([_INT] * len(FLAGS)) + r"\]$"


def parse_label_list(typed: DataFrame, column: str = "labels") -> DataFrame:
    """Add labels_valid, l_n..l_o (NULL unless valid) and agrees (valid and equal to every cast flag)."""
    text = F.trim(F.col(column))
    valid = F.coalesce(text.rlike(LABEL_LIST_PATTERN), F.lit(False))
    parsed = {f"l_{f}": F.when(valid, F.regexp_extract(text, LABEL_LIST_PATTERN, i + 1).try_cast("int"))
              for i, f in enumerate(FLAGS)}
    out = typed.withColumn("labels_valid", valid).withColumns(parsed)
    agree = F.lit(True)
    for f in FLAGS:
        agree = agree & F.coalesce(F.col(f"l_{f}") == F.col(f"dx_{f}"), F.lit(False))
    return out.withColumn("agrees", F.col("labels_valid") & agree)
