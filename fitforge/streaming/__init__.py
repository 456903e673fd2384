"""Incremental, checkpointed versions of the landing and ingest jobs.

Every stream reads files as they land (``readStream`` over a folder) and
keeps its progress in a checkpoint folder, so a stop and restart neither
repeats nor loses input.  Writes from ``foreachBatch`` go to a partition
named by the micro-batch id and overwrite only that partition, so a batch
re-run after a failure replaces its own partial output instead of adding to
it.
"""
