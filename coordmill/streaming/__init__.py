"""Structured Streaming versions of the jobs.

Export files land in a watched folder as parquet files with a fixed schema
(one landed file holds whole export files).  Every stream writes through
``foreachBatch`` into a table partition named after the micro-batch id with
dynamic partition overwrite: when a stopped stream restarts, Spark replays the
unfinished batch with the same id and the same files, so the partition is
replaced instead of appended twice.  Progress lives in the checkpoint folder.
"""

__all__ = [
    
    
]
