"""Column names, indicator groups and codes shared by every job.

Areas (counties) carry social-vulnerability indicators; facilities are custodial
facility records naming the county they stand in.  The names below are the ones
the delivered records use.
"""

from __future__ import annotations

# Code that delivered indicator and population cells use for "missing".
MISSING = -999

# Delivered file names are "<prefix><Region name><suffix>".
AREA_FILE_PREFIX = "svi_county_GISJOIN."
FACILITY_FILE_PREFIX = "prison_boundaries_geo."
FILE_SUFFIX = ".raw_data.json"

# The thirteen model indicators, in the order the models use them.
MODEL_FEATURES = (
    "EP_POV", "EP_UNEMP", "EP_PCI", "EP_NOHSDP", "EP_UNINSUR",
    "EP_DISABL", "EP_SNGPNT", "EP_LIMENG",
    "EP_MINRTY",
    "EP_MUNIT", "EP_MOBILE", "EP_CROWD", "EP_NOVEH",
)

# Model feature groups: all thirteen, socioeconomic, household, housing-transport.
# Minority status has no model of its own.
MODEL_GROUPS = {
    "all": MODEL_FEATURES,
    "theme1": ("EP_POV", "EP_UNEMP", "EP_PCI", "EP_NOHSDP", "EP_UNINSUR"),
    "theme2": ("EP_DISABL", "EP_SNGPNT", "EP_LIMENG"),
    "theme4": ("EP_MUNIT", "EP_MOBILE", "EP_CROWD", "EP_NOVEH"),
}

# The fifteen indicators of the vulnerability index, in theme order.
INDEX_INDICATORS = (
    "POV", "UNEMP", "PCI", "NOHSDP",
    "AGE65", "AGE17", "DISABL", "SNGPNT",
    "MINRTY", "LIMENG",
    "MUNIT", "MOBILE", "CROWD", "NOVEH", "GROUPQ",
)

# Index themes: which indicator ranks are summed into each theme.
INDEX_THEMES = {
    "THEME1": ("POV", "UNEMP", "PCI", "NOHSDP"),
    "THEME2": ("AGE65", "AGE17", "DISABL", "SNGPNT"),
    "THEME3": ("MINRTY", "LIMENG"),
    "THEME4": ("MUNIT", "MOBILE", "CROWD", "NOVEH", "GROUPQ"),
}

# Income is ranked in reverse: a lower income is more vulnerable.
REVERSED_INDICATORS = ("PCI",)

# Percentages the index derives from estimated counts: (indicator, denominator).
DERIVED_PERCENTAGES = (
    ("AGE65", "E_TOTPOP"), ("AGE17", "E_TOTPOP"), ("MINRTY", "E_TOTPOP"),
    ("GROUPQ", "E_TOTPOP"),
    ("SNGPNT", "E_HH"), ("CROWD", "E_HH"), ("NOVEH", "E_HH"),
    ("MUNIT", "E_HU"), ("MOBILE", "E_HU"),
)

# A rank at or above this value flags an indicator as top decile.
FLAG_THRESHOLD = 0.9

# Prefixes of indicator columns in area records.
INDICATOR_PREFIXES = ("E_", "M_", "EP_", "MP_", "EPL_", "SPL_", "RPL_", "F_")

# Columns of the central rate table.
RATE_COLUMNS = (
    "STATE", "COUNTY", "FIPS", "E_TOTPOP",
    "facility_county", "TOTAL_PRISON_POP", "incarceration_rate",
)

# Columns of the rate reports.
REPORT_COLUMNS = (
    "STATE", "COUNTY", "FIPS", "E_TOTPOP", "TOTAL_PRISON_POP", "incarceration_rate",
)

LABEL = "incarceration_rate"


def epl(indicator: str) -> str:
    return f"EPL_{indicator}"


def ep(indicator: str) -> str:
    return f"EP_{indicator}"
