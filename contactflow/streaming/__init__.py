"""Structured Streaming versions of the intake and activity jobs.

Every stream keeps its progress (and any aggregation state) in a checkpoint folder, so a
restarted query resumes where it stopped: input files already committed are not read
again. Sinks are written per micro-batch into `batch_id=<n>` folders (grouped in epochs of
batches) that a replayed batch overwrites whole, which makes the output exactly-once
without a transactional table format.
"""
