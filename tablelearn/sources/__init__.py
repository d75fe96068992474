"""Readers: declared-schema tables, delimited text, whole files and file listings."""

from tablelearn.sources.files import file_manifest, scan_delimited, scan_dictionary, scan_whole_files
from tablelearn.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table", "scan_delimited", "scan_whole_files", "file_manifest", "scan_dictionary"]
