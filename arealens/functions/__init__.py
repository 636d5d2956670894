"""Column expressions: name keys, region extraction and exact arithmetic."""

from arealens.functions.names import (
    area_county_key,
    area_file_region,
    facility_county_key,
    facility_region,
    named_county_key,
    region_from_file_name,
    state_key,
    trim_spaces,
)
from arealens.functions.numeric import half_up_units, md5_bucket, ratio

__all__ = [
    "area_county_key",
    "area_file_region",
    "facility_county_key",
    "facility_region",
    "half_up_units",
    "md5_bucket",
    "named_county_key",
    "ratio",
    "region_from_file_name",
    "state_key",
    "trim_spaces",
]
