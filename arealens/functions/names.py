"""Column expressions that turn delivered names into region and join keys.

Each key keeps exactly the normalisation the analysis defines: trimming removes
ASCII spaces only (tabs stay), and suffixes and accent forms are not folded.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from arealens.columns import AREA_FILE_PREFIX, FACILITY_FILE_PREFIX, FILE_SUFFIX


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name_pattern(prefix: str, suffix: str = FILE_SUFFIX) -> str:
    return "^" + re.escape(prefix) + "(.*)" + re.escape(suffix) + "$"


def region_from_file_name(file_name, prefix: str, suffix: str = FILE_SUFFIX) -> Column:
    """Text between ``prefix`` and ``suffix`` of a delivered file name, as written.

    Null when the name does not have that shape.
    """
    c = _col(file_name)
    pattern = file_name_pattern(prefix, suffix)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def facility_region(file_name="file_name") -> Column:
    """Region of a facility row: its file's region name in capitals."""
    return F.upper(region_from_file_name(file_name, FACILITY_FILE_PREFIX))


def area_file_region(file_name="file_name") -> Column:
    """Region name of an area file, spaces and case kept."""
    return region_from_file_name(file_name, AREA_FILE_PREFIX)


def trim_spaces(c) -> Column:
    """Remove leading and trailing ASCII spaces (not tabs or other white space)."""
    return F.btrim(_col(c), F.lit(" "))


def area_county_key(county="COUNTY") -> Column:
    """Join key on the area side: upper case, no trimming."""
    return F.upper(_col(county))


def facility_county_key(county="COUNTY") -> Column:
    """Join key on the facility side: ASCII spaces trimmed, upper case."""
    return F.upper(trim_spaces(county))


def state_key(state="STATE") -> Column:
    """Key of a typed region name: ASCII spaces trimmed, upper case."""
    return F.upper(trim_spaces(state))


def named_county_key(county="COUNTY", suffix: str = " COUNTY", ignore_case: bool = False) -> Column:
    """Key of a typed county name: trimmed, a final suffix dropped, upper case.

    By default the suffix must match exactly in case, so "Kessing County"
    keeps it; ``ignore_case=True`` drops it in any case.
    """
    pattern = ("(?i)" if ignore_case else "") + re.escape(suffix) + "$"
    return F.upper(F.regexp_replace(trim_spaces(county), pattern, ""))


def clean_name(name: str) -> str | None:
    """A county name as people mean it: composed, upper case, without white space around it or a final COUNTY."""
    upper = unicodedata.normalize("NFC", name).upper().strip()
    return re.sub(r"(^|\s+)COUNTY$", "", upper) or None


def clean_county_name(county="COUNTY") -> Column:
    """``clean_name`` of a column; null for null and empty names.

    Spark has no function for composed Unicode forms, so names are cleaned in Arrow
    batches, each distinct name of a batch once.
    """

    @F.pandas_udf("string")
    def clean(names: pd.Series) -> pd.Series:
        return names.map({name: clean_name(name) for name in names.dropna().unique()})

    return clean(_col(county))
