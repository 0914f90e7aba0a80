"""Incremental jobs that process files as they arrive and resume from a checkpoint after a restart.

Each job reads the Parquet files added to ``landing_dir`` since its last run. Without a
``landing_dir``, it backfills by replaying the data folder's table in several batches.
"""
