"""Structured Streaming versions of landing, upserting and hourly state.

Delivered dump files arrive in a landing folder; each file holds raw reading
rows plus their ``file_id`` and ``snapshot_date``.  Path and landing instant
come from the delivery log (``snapshot_files``), read anew for every
micro-batch.  Every query keeps its progress in a checkpoint folder, so it can
be stopped and restarted at any point without losing or repeating a file's
rows.
"""

__all__ = [
    
    
    
]
