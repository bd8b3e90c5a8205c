"""shopframe: Spark-native feature engineering and model jobs for a product
catalogue and its customer reviews.

The package is organised by role:

* ``sources``   - declared schemas, table readers, report and table writers.
* ``functions`` - ``Column -> Column`` helpers for nested catalogue fields.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (profiles,
  enrichment joins, imputation, encoding, embeddings, trees, review hygiene).
* ``plans``     - the end-to-end jobs, each ``(spark, data_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming jobs over the review feed.
"""

__version__ = "0.2.0"
