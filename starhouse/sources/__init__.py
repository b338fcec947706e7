"""Readers for the raw inputs: Parquet and JSON files, and relational tables over JDBC."""

from starhouse.sources.files import RawInputs, SourceFolder, Sources, load_sources, read_json, read_parquet, source_path
from starhouse.sources.relational import id_boundaries, read_jdbc, string_slices, write_jdbc
from starhouse.sources.schemas import SOURCE_SCHEMAS

__all__ = [
    "RawInputs",
    "SOURCE_SCHEMAS",
    "SourceFolder",
    "Sources",
    "id_boundaries",
    "load_sources",
    "read_jdbc",
    "read_json",
    "read_parquet",
    "source_path",
    "string_slices",
    "write_jdbc",
]
