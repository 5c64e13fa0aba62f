"""Structured Streaming jobs over the order feed read as a stream of loads.

Every job checkpoints its progress under a checkpoint folder and keeps its
results in a :class:`~starmart.sources.store.TableStore`. Micro-batches
write through ``foreachBatch``; each commit is tagged with its batch id, and
a replayed batch (after a stop or a lost executor) skips the writes that
batch already committed, so a restart neither loses nor doubles rows. The
merges are idempotent besides, so results do not depend on how the stream
is cut into batches.
"""
