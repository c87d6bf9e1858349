"""Python tasks over whole texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from adpulse.session import share_package

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def ready_workers(spark: SparkSession) -> None:
    """Send this package to the Python workers, and bound the bytes of the batches they get.

    Spark counts rows for a batch, and 10,000 long texts fill the memory of an executor and
    its workers several times over.  A session that sets its own bound keeps it.
    """
    share_package(spark)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
