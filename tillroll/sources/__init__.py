"""Raw table schemas, readers and table sinks."""

from tillroll.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from tillroll.sources.raw import RawTables, read_raw

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawTables", "read_raw"]
