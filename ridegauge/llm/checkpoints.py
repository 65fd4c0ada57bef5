"""Cut lineage with a copy in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ridegauge import storage


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder, so a lost executor loses nothing."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(storage.shared_dir(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared folder as Parquet, which suits long texts: it is compressed and read by column."""
    path = f"{storage.shared_dir(df.sparkSession)}/ridegauge/rows/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
