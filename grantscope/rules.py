"""Cleaning rules and report settings that the jobs take as parameters."""

from __future__ import annotations

# Old FP7 status codes and the H2020 words that replace them.
STATUS_RECODE = {"ONG": "SIGNED", "CLO": "CLOSED", "CAN": "TERMINATED"}

# Cities whose rows are assigned a country code, whatever country they carried.
CITY_COUNTRY = {"skopje": "MK", "bitola": "MK"}

FRAMEWORKS = ("FP7", "H2020")
# Only this framework's participant rows repeat per contact person and are deduplicated.
DEDUPLICATED_FRAMEWORKS = ("FP7",)

# Programmes that both frameworks have in common: whole FP7 codes, and how H2020 codes begin.
COMPARABLE_FP7 = (
    "FP7-HEALTH", "FP7-TRANSPORT", "FP7-SSH", "FP7-SECURITY", "FP7-IDEAS-ERC", "FP7-PEOPLE", "FP7-SIS", "FP7-COH",
)
COMPARABLE_H2020 = (
    "H2020-EU.1.", "H2020-EU.3.1.", "H2020-EU.3.4.", "H2020-EU.3.6.", "H2020-EU.3.7.", "H2020-EU.5.",
)

# Cohort labels whose projects form the proxy set.
DEFAULT_ANCHORS = ("HBU", "TLU")
DEFAULT_ORG_PATTERN = "UNIVERSITEIT"
DEFAULT_XML_ORG = "1900013"
DEFAULT_FIRST_FILES = 50
DIMENSION_LANGUAGE = "en"
COORDINATOR = "coordinator"
