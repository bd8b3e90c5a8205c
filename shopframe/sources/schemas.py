"""Declared schemas of the five inputs.

Jobs never infer types: a table is read with one of these schemas and the
file's own schema is checked against it first (see ``sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import types as T

REVIEW = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("helpful", T.ArrayType(T.IntegerType())),
        T.StructField("reviewText", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("ingestedAt", T.TimestampType()),
    ]
)

PRODUCT = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("imUrl", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("salesRank", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField(
            "related", T.MapType(T.StringType(), T.ArrayType(T.StringType()))
        ),
        T.StructField("description", T.StringType()),
    ]
)

PRODUCT_PROCESSED = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

ML_FEATURES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("overall", T.DoubleType()),
    ]
)

#: Input name -> declared schema, in the order the jobs load them.
SCHEMAS: dict[str, T.StructType] = {
    "review": REVIEW,
    "product": PRODUCT,
    "product_processed": PRODUCT_PROCESSED,
    "ml_features_train": ML_FEATURES,
    "ml_features_test": ML_FEATURES,
}

#: Timestamps keep their microseconds in text formats.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
