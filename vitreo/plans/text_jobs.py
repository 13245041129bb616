"""Jobs over the diagnostic keyword text of the exam rows, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitreo.functions.cohort import own_keywords
from vitreo.operators import cohort as C
from vitreo.operators import keywords as K
from vitreo.plans.cohort_reports import TYPED_EXAMS_SQL
from vitreo.session import run_dir
from vitreo.sources.tables import read_table


def keyword_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed exam rows with ``keywords``: the keywords of the eye the row's image shows."""
    return C.typed_exams(read_table(spark, data_dir, "exam_records")).withColumn("keywords", own_keywords())


def keyword_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each keyword phrase occurs over exam rows and distinct patients."""
    return K.keyword_frequencies(keyword_rows(spark, data_dir))


def top_keywords_by_label(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five most frequent keyword phrases among each diagnosis's positive rows."""
    return K.top_keywords_by_label(keyword_rows(spark, data_dir), k)


def keyword_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF term weights of every distinct keyword text."""
    return K.keyword_tfidf(keyword_rows(spark, data_dir))


def keyword_word_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn 100-value word vectors from the keywords; save the model and per-row text vectors.

    Returns the vocabulary: term, occurrences and vector. The per-row text vector (the mean
    of the row's in-vocabulary term vectors) is written beside the model for the
    image-plus-text classifier.
    """
    out = out_dir or run_dir(spark, "keyword_vectors")
    rows = keyword_rows(spark, data_dir)
    K.fit_word_vectors(rows).write.mode("overwrite").parquet(f"{out}/model")
    words = spark.read.parquet(f"{out}/model")
    vectors = K.text_vectors(rows, words)
    rows.select("id", "filename", "loaded_at", "keywords").join(vectors, "keywords", "left").drop("keywords") \
        .write.mode("overwrite").parquet(f"{out}/row_vectors")
    return words


_PHRASES_SQL = """WITH r AS (
  SELECT *, CASE WHEN filename = left_fundus THEN left_keywords ELSE right_keywords END AS keywords FROM typed
), p AS (
  SELECT DISTINCT rid, id, phrase FROM (
    SELECT rid, id, lower(trim(unnest(regexp_split_to_array(keywords, '[,，]')))) AS phrase
    FROM (SELECT row_number() OVER () AS rid, * FROM r)) WHERE phrase <> ''
)"""

KEYWORD_FREQUENCIES_SQL = f"""WITH {TYPED_EXAMS_SQL}, {_PHRASES_SQL[5:]}
SELECT phrase, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT id) AS BIGINT) AS patients FROM p GROUP BY phrase"""

_ROWS_SQL = """r AS (
  SELECT row_number() OVER () AS rid, *,
    CASE WHEN filename = left_fundus THEN left_keywords ELSE right_keywords END AS keywords FROM typed
)"""

TOP_KEYWORDS_BY_LABEL_SQL = f"""WITH {TYPED_EXAMS_SQL}, {_ROWS_SQL},
p AS (
  SELECT DISTINCT rid, phrase, f FROM (
    SELECT rid, [dx_n, dx_d, dx_g, dx_c, dx_a, dx_h, dx_m, dx_o] AS f,
      lower(trim(unnest(regexp_split_to_array(keywords, '[,，]')))) AS phrase FROM r) WHERE phrase <> ''
), labels(label, pos) AS (
  VALUES ('N', 0), ('D', 1), ('G', 2), ('C', 3), ('A', 4), ('H', 5), ('M', 6), ('O', 7)
), c AS (
  SELECT label, phrase, COUNT(*) AS rows FROM labels JOIN p ON p.f[labels.pos + 1] = 1 GROUP BY label, phrase
)
SELECT label, CAST(rank AS INTEGER) AS rank, phrase, CAST(rows AS BIGINT) AS rows FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY rows DESC, phrase) AS rank FROM c) WHERE rank <= 5"""

KEYWORD_TFIDF_SQL = f"""WITH {TYPED_EXAMS_SQL}, {_ROWS_SQL},
d AS (SELECT keywords FROM r WHERE keywords IS NOT NULL),
n AS (SELECT COUNT(*) AS n_docs FROM d),
t AS (SELECT keywords, COUNT(*) AS docs FROM d GROUP BY keywords),
tt AS (SELECT keywords, docs, unnest(list_filter(regexp_split_to_array(lower(keywords), '[^\\p{{L}}\\p{{Nd}}]+'),
                                                 lambda x: x <> '')) AS term FROM t),
tf AS (SELECT keywords, docs, term, COUNT(*) AS tf FROM tt GROUP BY keywords, docs, term),
df AS (SELECT term, SUM(docs) AS df FROM tf GROUP BY term)
SELECT keywords, term, CAST(tf AS BIGINT) AS tf, CAST(df AS BIGINT) AS df, ln((n_docs + 1) / (df + 1)) AS idf,
  tf * ln((n_docs + 1) / (df + 1)) AS tfidf
FROM tf JOIN df USING (term) CROSS JOIN n"""
