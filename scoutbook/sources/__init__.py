"""Readers and writers: declared table schemas, CSV and sheet-file scans, and
the shared storage folder that jobs write their tables and checkpoints to."""

from scoutbook.sources.tables import SCHEMAS, read_table
from scoutbook.sources.storage import new_run_dir, publish, storage_root, write_table

__all__ = ["SCHEMAS", "read_table", "storage_root", "new_run_dir", "write_table", "publish"]
