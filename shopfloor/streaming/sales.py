"""Running spend per customer over a stream of purchase rows.

Rows may arrive in any order and batches; totals are never windowed and no
row is dropped for lateness, so the state holds one running total per
customer, and the final totals equal the batch ``customer_spend``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopfloor.operators.sales import customer_spend
from shopfloor.streaming.sinks import keyed_batch_writer


def start_spend_stream(purchases: DataFrame, menu: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the running-spend query; each batch writes the customers it changed."""
    writer = (
        customer_spend(purchases, menu)
        .writeStream.outputMode("update")
        .foreachBatch(keyed_batch_writer(sink, ["customer_id"]))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
