"""Sources and sinks: explicit-schema readers and replacing writers."""

from cadenza.sources.sinks import read_csv_back, write_csv, write_json_lines, write_parquet
from cadenza.sources.tables import (
    read_artist_origins,
    read_optional,
    read_raw_tracks,
    read_raw_tracks_csv,
    read_responses,
    table_path,
)

__all__ = [
    "read_artist_origins", "read_csv_back", "read_optional", "read_raw_tracks",
    "read_raw_tracks_csv", "read_responses", "table_path", "write_csv", "write_json_lines",
    "write_parquet",
]
