"""Structured Streaming jobs that keep the panel, monitor, drift report and scores current.

Every job is a stateful streaming aggregation (or a per-batch scorer) whose
``foreachBatch`` sink writes the micro-batch's changed keys into a changelog
partitioned by ``batch_id``. A replayed batch overwrites its own partition,
so restarts from the checkpoint never count a row twice; the current table is
the newest changelog row per key.
"""
