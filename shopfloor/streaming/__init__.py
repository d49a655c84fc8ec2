"""Structured Streaming jobs: running spend, sensor summaries, checkout and
stock upkeep over feeds, and CSV parts ingested as they land.

Every job keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off without losing or repeating input. Keyed results are written
per micro-batch to a new folder ``<sink>/batch=<id>/attempt=<uuid>``; a batch
replayed after a restart adds an identical attempt, readers take one completed
attempt per batch and then the latest row per key (``latest_rows``). From time
to time the batches so far are merged into a snapshot, so that reading does not
slow down as batches pile up.
"""
