"""tidemark: a Spark-native click-stream engine.

Decodes JSON click payloads read from a message broker or landed files,
keeps each user's latest status, archives clicks as day-partitioned Parquet,
tracks consumed offsets, and answers batch, streaming and ad-hoc queries
with the same DataFrame transforms.
"""

__all__ = ["schemas", "session"]
