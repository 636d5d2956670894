"""Readers and writers for delivered area and facility records."""

from arealens.sources.json_files import read_area_json, read_facility_json, read_regions
from arealens.sources.tables import Tables, read_table

__all__ = [
    "Tables",
    "read_area_json",
    "read_facility_json",
    "read_regions",
    "read_table",
]
