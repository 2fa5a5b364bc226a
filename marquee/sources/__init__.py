"""Reading, typing, registering and writing catalogue tables."""

from marquee.sources.catalog import (
    CATALOG_TABLES,
    TYPED_COLUMNS,
    load_catalog,
    read_table,
    register_catalog,
    type_table,
)
from marquee.sources.text_files import read_tsv, read_csv, write_csv

__all__ = [
    "CATALOG_TABLES",
    "TYPED_COLUMNS",
    "load_catalog",
    "read_table",
    "register_catalog",
    "type_table",
    "read_tsv",
    "read_csv",
    "write_csv",
]
