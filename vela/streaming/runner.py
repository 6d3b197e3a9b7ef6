"""Exactly-once micro-batch output for streaming jobs.

Every attempt at a micro-batch is written to a folder of its own below
``<out>/batch_id=<n>``. One with a ``_SUCCESS`` marker is complete; only such folders are
read, and a restarted query that replays the batch writes nothing more. So a restart
neither loses nor repeats rows.
Progress lives in the query's checkpoint folder.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from vela.session import complete_outputs


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    if not written(df.sparkSession, out, batch_id):
        df.write.parquet(f"{out.rstrip('/')}/batch_id={batch_id}/try={uuid.uuid4().hex}")


def written(spark: SparkSession, out: str, batch_id: int | str) -> list[str]:
    """Folders of complete writes of a micro-batch (``*``: of all)."""
    return complete_outputs(spark, f"{out.rstrip('/')}/batch_id={batch_id}/try=*")


def run(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
) -> None:
    """Process everything available now, then stop; ``handle`` writes one micro-batch.

    State is kept in RocksDB, on the executors' disks, unless the session names a store of its own.
    """
    session = stream.sparkSession
    if session.conf.get(STATE_STORE, IN_MEMORY) == IN_MEMORY:
        session.conf.set(STATE_STORE, ROCKSDB)
    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All committed micro-batch rows (with their batch_id), or an empty table."""
    paths = written(spark, out, "*")
    if not paths:
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.option("basePath", out).parquet(*paths).drop("try")
