"""Reading feed tables and raw CSV files, and writing layer tables."""

from medrecon.sources.csv_lines import file_headers, parse_feed_files
from medrecon.sources.sinks import write_json_lines, write_layer
from medrecon.sources.tables import FEED_TABLE_NAMES, read_table

__all__ = [
    "FEED_TABLE_NAMES",
    "file_headers",
    "parse_feed_files",
    "read_table",
    "write_json_lines",
    "write_layer",
]
