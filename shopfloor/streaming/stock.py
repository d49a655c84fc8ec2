"""Keep the stock table current from the stock manager's change feed read as a stream.

Each micro-batch applies its changes to the stock as it stood after the
previous batch (``stock_manager_apply``) and writes the result as a new
snapshot, ``<state>/batch=<id>/attempt=<uuid>``, beside the older ones. A
replayed batch recomputes from the same earlier snapshot and writes an
identical attempt; readers take one completed attempt per batch, so no change
is applied twice and nothing is overwritten. The feed arrives in ascending ``seq``; a row at or below the
last applied ``seq`` is a replay and is skipped. The current stock is the
newest complete snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopfloor import schemas
from shopfloor.operators.stock_manager import stock_manager_apply
from shopfloor.streaming.sinks import attempt_path, finished_attempts

SEED = -1


def _completed(spark: SparkSession, state: str) -> dict[int, str]:
    """Completed snapshots: batch id -> attempt folder."""
    return finished_attempts(spark, state, "applied/_SUCCESS")


def _read_snapshot(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    stock = spark.read.schema(schemas.STOCK_ITEMS).parquet(f"{folder}/stock")
    last = spark.read.parquet(f"{folder}/applied")
    return stock, last


def current_stock(spark: SparkSession, state: str) -> DataFrame:
    """The stock after the last completed batch."""
    done = _completed(spark, state)
    return _read_snapshot(spark, done[max(done)])[0]


def start_stock_changes_stream(changes: DataFrame, items: DataFrame, state: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Start applying the change stream; ``items`` seeds the state on the first run."""
    spark = items.sparkSession
    if SEED not in _completed(spark, state):
        seed = attempt_path(state, SEED)
        items.select(*schemas.STOCK_ITEMS.fieldNames()).write.parquet(f"{seed}/stock")
        spark.createDataFrame([(None,)], "last_seq long").write.parquet(f"{seed}/applied")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The feed logic reads the batch many times; keep it cached for this call.
        batch = batch.persist()
        done = _completed(spark, state)
        stock, last = _read_snapshot(spark, done[max(b for b in done if b < batch_id)])
        last_seq = last.first()["last_seq"]
        fresh = batch if last_seq is None else batch.where(F.col("seq") > F.lit(last_seq))
        target = attempt_path(state, batch_id)
        stock_manager_apply(stock, fresh).write.parquet(f"{target}/stock")
        seen = batch.agg(F.max("seq").alias("last_seq"))
        if last_seq is not None:
            seen = seen.select(F.greatest(F.col("last_seq"), F.lit(last_seq)).alias("last_seq"))
        seen.write.parquet(f"{target}/applied")
        batch.unpersist()

    writer = (changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
