"""Stored copies that survive the loss of an executor, and small results for
the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

from shopframe.session import shared_dir


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``.  Later uses read the
    stored rows, whichever executors are left.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def to_driver(df: DataFrame) -> pd.DataFrame:
    """The rows of a result of bounded size, as columns rather than objects."""
    return df.toArrow().to_pandas()
