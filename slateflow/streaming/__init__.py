"""Structured Streaming jobs over the add-to-cart log.

Each stream de-duplicates events by ``event_id`` with Spark's checkpointed
streaming state, so a re-delivery is dropped however late it arrives, and
writes every micro-batch with ``foreachBatch`` into a folder named by the
batch id, so a replayed batch overwrites its own output instead of adding
to it. Readers use only committed batch folders.
"""
