"""Checkout over an unbounded feed of cart requests, with stock kept per item.

Requests arrive in ascending ``seq``. Each micro-batch is served by the batch
``checkout`` against the stock that earlier batches left, so an item that most
requests want spreads over many tasks here too. A batch's outcomes are appended
to ``<sink>/outcomes`` and never changed; the stock of the items it touched goes
to ``<sink>/stock``, which the stock table seeds once. A batch replayed after a
restart starts from the same stock and gives the same outcomes, and readers take
one attempt per batch, so a restart neither loses nor repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopfloor import schemas
from shopfloor.operators.checkout import checkout
from shopfloor.sources.tables import write_table
from shopfloor.streaming.sinks import attempt_path, finished_attempts, keyed_batch_writer, latest_rows

SEED = -1
STOCK = StructType().add("item_id", "long").add("total_quantity", "integer")


def start_checkout_stream(requests: DataFrame, items: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start serving the request stream; ``items`` seeds the stock on the first run."""
    spark, stock = items.sparkSession, f"{sink}/stock"
    if not finished_attempts(spark, stock, before=SEED + 1):
        items.select(*STOCK.fieldNames()).write.parquet(attempt_path(stock, SEED))
    write_stock = keyed_batch_writer(stock, ["item_id"])

    def serve(batch: DataFrame, batch_id: int) -> None:
        # checkout reads the requests more than once; keep them for this call
        batch = batch.persist()
        left = latest_rows(spark, stock, STOCK, ["item_id"], before=batch_id)
        outcomes = write_table(checkout(left, batch), attempt_path(f"{sink}/outcomes", batch_id))
        touched = outcomes.where("stock_after is not null").groupBy("item_id").agg(
            F.min("stock_after").alias("total_quantity"))
        write_stock(touched, batch_id)
        batch.unpersist()

    writer = requests.writeStream.foreachBatch(serve).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def served_requests(spark: SparkSession, sink: str) -> DataFrame:
    """The outcome of every request served so far, as ``checkout`` has them."""
    finished = finished_attempts(spark, f"{sink}/outcomes")
    if not finished:
        return spark.createDataFrame([], schemas.CHECKOUT_OUTCOMES)
    return spark.read.schema(schemas.CHECKOUT_OUTCOMES).parquet(*finished.values())
