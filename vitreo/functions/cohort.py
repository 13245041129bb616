"""Column expressions for exam fields: text casts, age bands, label counts and eye sides.

Every exam field arrives as text typed by a clinic. These expressions turn it into typed
values inside the JVM, so they stay in whole-stage code generation. Each is defined once as
a SQL expression: a DataFrame projection built from SQL text is parsed by the JVM in one
call, which is several times cheaper to plan than the same tree built call by call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Diagnosis flag columns in the order of the label list: normal, diabetic retinopathy,
# glaucoma, cataract, age-related macular degeneration, hypertension, myopia, other.
FLAGS = ["n", "d", "g", "c", "a", "h", "m", "o"]

# Inclusive age bands of the published summaries; anything else (older, negative, unknown) is '81+'.
AGE_BANDS = [(0, 20, "0-20"), (21, 30, "21-30"), (31, 40, "31-40"), (41, 50, "41-50"),
             (51, 60, "51-60"), (61, 70, "61-70"), (71, 80, "71-80")]
AGE_BAND_OTHER = "81+"

# Twenty-year bands used to encode age for learning; NULL and negative ages stay NULL.
AGE_BANDS_20 = [(0, 20, "0-20"), (21, 40, "21-40"), (41, 60, "41-60"), (61, 80, "61-80")]
AGE_BAND_20_OVER = "81+"

# A number typed as text: optional sign, digits, optional decimal part (which is dropped).
INT_TEXT_PATTERN = r"^([+-]?[0-9]+)([.][0-9]+)?$"


def _q(name: str) -> str:
    return f"`{name}`"


def int_from_text_sql(column: str) -> str:
    """SQL: integer part of a number typed as text in ``column``; NULL for anything else.

    ``' 45 '`` gives 45, ``'69.7'`` gives 69, ``'1.0'`` gives 1; ``'abc'``, ``''`` and
    ``'N/A'`` give NULL. Out-of-range digits give NULL instead of failing under ANSI mode.
    """
    c = f"trim({_q(column)})"
    return (f"CASE WHEN {c} RLIKE '{INT_TEXT_PATTERN}' "
            f"THEN try_cast(regexp_extract({c}, '{INT_TEXT_PATTERN}', 1) AS INT) END")


def age_group_sql(age: str, bands=AGE_BANDS, other: str = AGE_BAND_OTHER) -> str:
    """SQL: band label of an integer age; ages outside every band (NULL included) get ``other``."""
    whens = " ".join(f"WHEN {_q(age)} BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in bands)
    return f"CASE {whens} ELSE '{other}' END"


def age_band20_sql(age: str) -> str:
    """SQL: twenty-year band for learning, '81+' above 80, NULL when unknown or negative."""
    whens = " ".join(f"WHEN {_q(age)} BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in AGE_BANDS_20)
    return f"CASE {whens} WHEN {_q(age)} > {AGE_BANDS_20[-1][1]} THEN '{AGE_BAND_20_OVER}' END"


def label_count_sql(flag_cols: list[str]) -> str:
    """SQL: number of positive flags; NULL when any flag is NULL."""
    return " + ".join(_q(c) for c in flag_cols)


def eye_side_sql(filename="filename", left="left_fundus", right="right_fundus") -> str:
    """SQL: 'left' or 'right' when the row's own image is that eye's file, else NULL."""
    f = _q(filename)
    return f"CASE WHEN {f} = {_q(left)} THEN 'left' WHEN {f} = {_q(right)} THEN 'right' END"


def own_keywords_sql(filename="filename", left="left_fundus", left_kw="left_keywords",
                     right_kw="right_keywords") -> str:
    """SQL: keywords of the eye the row's image shows: left keywords for the left file, else right."""
    return f"CASE WHEN {_q(filename)} = {_q(left)} THEN {_q(left_kw)} ELSE {_q(right_kw)} END"


def sex_code_sql(sex: str) -> str:
    """SQL: 0 for exactly 'Male', 1 for exactly 'Female', NULL for anything else."""
    return f"CASE WHEN {_q(sex)} = 'Male' THEN 0 WHEN {_q(sex)} = 'Female' THEN 1 END"


# Column forms of the expressions above, for DataFrame code.

def int_from_text(column: str) -> Column:
    return F.expr(int_from_text_sql(column))


def age_group(age: str, bands=AGE_BANDS, other: str = AGE_BAND_OTHER) -> Column:
    return F.expr(age_group_sql(age, bands, other))


def age_band20(age: str) -> Column:
    return F.expr(age_band20_sql(age))


def label_count(flag_cols: list[str]) -> Column:
    return F.expr(label_count_sql(flag_cols))


def eye_side(filename="filename", left="left_fundus", right="right_fundus") -> Column:
    return F.expr(eye_side_sql(filename, left, right))


def own_keywords(filename="filename", left="left_fundus", left_kw="left_keywords",
                 right_kw="right_keywords") -> Column:
    return F.expr(own_keywords_sql(filename, left, left_kw, right_kw))


def sex_code(sex: str) -> Column:
    return F.expr(sex_code_sql(sex))
