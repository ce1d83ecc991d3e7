"""Column lists and fixed constants of the permit data model.

The raw export carries every value as text; these lists say which columns
become dates, flags, money or plain numbers when the export is typed, and
which columns the delay model may see.
"""

from __future__ import annotations

# Identifier columns carried through as text.
ID_COLS = ["buildingpermitno", "objectid", "externalid"]

# Month/day/year dates; createddate is the filing date.
DATE_COLS = ["createddate", "issuedate", "datereviewscompleted", "completeddate"]

# Work flags, in the order the model uses them.
WORK_FLAGS = [
    "addition",
    "alteration",
    "newbuilding",
    "demolition",
    "repair",
    "pool",
    "fence",
    "solar",
    "solarvpinstallation",
    "electricalwork",
    "plumbingwork",
    "retainingwall",
    "shellonly",
    "foundationonly",
    "ohana",
    "accessorydwellingunitadu",
]

# Government project flags: typed like work flags but never model inputs.
GOV_FLAGS = ["cityproject", "stateproject"]

FLAG_COLS = WORK_FLAGS + GOV_FLAGS

# Currency text such as "$25,000.00".
CURRENCY_COLS = ["estimatedvalueofwork", "acceptedvalue", "bpfeescollected"]

# Areas and counts written as plain numbers.
NUMERIC_COLS = [
    "totalfloorarea",
    "existingfloorarea",
    "newfloorarea",
    "numroomsadd",
    "numroomsdel",
    "numunitsadd",
    "numunitsdel",
    "finalstories",
]

CLASS_COLS = [
    "buildingpermittype",
    "commercialresidential",
    "proposeduse",
    "statusdescription",
    "statusid",
]

STRUCTURE_COLS = [
    "occupancygroupcategory",
    "occupancygroupresidential",
    "typesofconstructionactual",
    "typesofconstructionmin",
    "structurecode",
]

CONTRACTOR_COLS = ["contractor", "contractorelectrical", "contractorplumbing"]
LOCATION_COLS = ["jobaddress", "joblocation", "tmk", "address"]
ROUTING_COLS = ["processreviewtype", "locationpermitissued"]
PARTY_COLS = ["planmaker", "applicant"]

TEXT_COLS = (
    ID_COLS + CLASS_COLS + STRUCTURE_COLS + CONTRACTOR_COLS + LOCATION_COLS + ROUTING_COLS + PARTY_COLS
)

# Whole cells that count as missing in the raw export (the default missing-value
# tokens of the CSV reader the export format was designed around).
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Model inputs, in order: two categorical codes, one number, then the work flags.
CATEGORICAL_FEATURES = ["buildingpermittype", "commercialresidential"]
NUMERIC_FEATURES = ["estimatedvalueofwork"]
FEATURE_ORDER = CATEGORICAL_FEATURES + NUMERIC_FEATURES + WORK_FLAGS

TARGET_COLS = ["wait_days", "wait_days_raw", "is_fast_track"]
ID_CARRY_COLS = ["permit_id", "buildingpermitno", "createddate"]

# Columns known only after filing (or not at filing time); none may be a model input.
POST_FILING_COLS = [
    "issuedate",
    "datereviewscompleted",
    "completeddate",
    "statusdescription",
    "statusid",
    "bpfeescollected",
    "locationpermitissued",
    "processreviewtype",
    "acceptedvalue",
    "contractor_score",
]

UNKNOWN = "Unknown"

# Temporal split of filing years: train up to TRAIN_MAX_YEAR, validation in
# VALIDATION_YEAR, test from TEST_MIN_YEAR on.
TRAIN_MAX_YEAR = 2022
VALIDATION_YEAR = 2023
TEST_MIN_YEAR = 2024

# Risk bands on expected wait days: [0, 7) Fast, [7, 60) Normal, [60, 180) Slow.
RISK_BAND_EDGES = [(7.0, "Fast"), (60.0, "Normal"), (180.0, "Slow")]
RISK_BAND_TOP = "High-risk"
