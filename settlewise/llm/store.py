"""Intermediate tables on the shared storage that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame

from settlewise.session import checkpoint_root


# For rows of several megabytes. Parquet looks at the size of what it holds only every 100 rows, and
# readers take a whole row group at once; with these, both hold about as much as one group.
LARGE_ROWS = {"parquet.block.size": 32 << 20, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1,
              "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def stored(df: DataFrame, **options: int) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so later jobs neither recompute nor lose it."""
    path = f"{checkpoint_root(df.sparkSession)}/llm-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release(df: DataFrame) -> DataFrame:
    """Free the shuffle files of finished jobs before the next large one, and return ``df``.

    Spark deletes them when the driver's JVM collects the plans that own them, which a quiet
    driver may not do for hours. The second collection finds what the first one's clean-up let go.
    """
    for _ in range(2):
        df.sparkSession.sparkContext._jvm.System.gc()
        time.sleep(0.5)
    return df
