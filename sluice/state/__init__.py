"""Job state persisted between micro-batches or loads.

State is stored in tables rather than Spark's keyed state store because its natural key is the
shard: a few tasks would handle all traffic, and each drain would be sorted in a single task. Batch
N always reads the snapshot before N and writes version N, so retries are idempotent.
"""
