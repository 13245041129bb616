"""Safe storage keys for uploaded file names.

A name is made safe as a web server makes upload names safe: Unicode NFKD normalisation,
non-ASCII characters dropped, path separators turned into spaces, whitespace runs joined
by '_', every character outside ``A-Za-z0-9_.-`` deleted, and outer '.' and '_' stripped.
Only the normalisation runs in Python (Spark SQL has no NFKD function), as an
Arrow-batched pandas UDF; the rest are JVM regular expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitreo.session import ship_package

# ASCII whitespace as Python's str.split() sees it (includes the four separator controls).
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f ]"


@F.pandas_udf(T.StringType())
def nfkd(s: pd.Series) -> pd.Series:
    """Unicode NFKD normal form of each text (NULL stays NULL)."""
    return s.str.normalize("NFKD")


def safe_name(name: str | Column) -> Column:
    """The safe form of a file name or raw key; '' when nothing survives."""
    ship_package()
    c = F.col(name) if isinstance(name, str) else name
    text = F.when(c.rlike(r"[^\x00-\x7f]"), nfkd(c)).otherwise(c)
    text = F.regexp_replace(text, r"[^\x00-\x7f]", "")
    text = F.regexp_replace(text, "/", " ")
    text = F.regexp_replace(text, rf"^{_WS}+|{_WS}+$", "")
    text = F.regexp_replace(text, rf"{_WS}+", "_")
    text = F.regexp_replace(text, r"[^A-Za-z0-9_.\-]", "")
    return F.regexp_replace(text, r"^[._]+|[._]+$", "")
