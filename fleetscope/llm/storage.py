"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fleetscope.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table below ``spark.checkpoint.dir`` and read back.

    This cuts the lineage: what is built on it survives lost executors without starting over. The
    files stay until the folder's own clean-up, like those of ``DataFrame.checkpoint``.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
