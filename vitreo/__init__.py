"""vitreo: Spark-native analytics for multi-label eye-screening cohorts and their fundus images.

Sub-packages:

- ``sources``   readers and writers: raw exam exports, image folders, the summary store.
- ``functions`` column expressions shared by all jobs (text casts, age bands, safe keys, vectors).
- ``operators`` DataFrame -> DataFrame building blocks (cohort statistics, intake checks,
  image features, embeddings, text features, classifiers).
- ``plans``     the jobs a data team runs, each a function of ``(spark, data_dir)``.
- ``streaming`` Structured Streaming versions of the intake and monitoring jobs.
"""

__version__ = "0.1.0"
