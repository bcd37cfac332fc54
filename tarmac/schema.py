"""Column roles of the on-time flight records.

The raw records follow the layout of the public airline on-time files. Only the
columns known at take-off (plus the arrival delay, the target) are used for
modelling; the rest are dropped before any other cleaning.
"""

from __future__ import annotations

# Columns unknown at take-off, or too sparse to keep, removed first.
UNUSABLE_COLUMNS = [
    "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay", "CancellationCode", "Year",
]

# Columns parsed to 32-bit integers, in parsing order.
INTEGER_COLUMNS = [
    "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime",
    "CRSElapsedTime", "ArrDelay", "DepDelay", "Distance", "TaxiOut", "Cancelled",
]

# Columns kept as text: categories for the models.
TEXT_COLUMNS = ["FlightNum", "TailNum", "UniqueCarrier", "Origin", "Dest"]

CANCELLED = "Cancelled"
ARR_DELAY = "ArrDelay"
DELAY_STATUS = "ArrDelayStatus"
ROW_ID = "row_id"

# The 17 columns the cleaning job needs, in the order of the clean table.
REQUIRED_COLUMNS = [
    "Month", "DayofMonth", "DayOfWeek", "FlightNum", "TailNum", "DepTime", "CRSDepTime",
    "CRSArrTime", "UniqueCarrier", "CRSElapsedTime", "ArrDelay", "DepDelay", "Origin", "Dest",
    "Distance", "TaxiOut", "Cancelled",
]

# Columns of the clean table, in order, targets last (row_id leads as the record key).
CLEAN_COLUMNS = [
    "Month", "DayofMonth", "DayOfWeek", "FlightNum", "TailNum", "DepTime", "CRSDepTime",
    "CRSArrTime", "UniqueCarrier", "CRSElapsedTime", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiOut", "ArrDelay", "ArrDelayStatus",
]

# Values that must be present for a row to be kept, in the order a missing one is reported.
COMPLETENESS_ORDER = [
    "Month", "DayofMonth", "DayOfWeek", "FlightNum", "TailNum", "DepTime", "CRSDepTime",
    "CRSArrTime", "UniqueCarrier", "CRSElapsedTime", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiOut", "ArrDelay",
]

# Natural key of a flight; a later delivery of the same key is a revision.
FLIGHT_KEY = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin"]
FLIGHT_MONTH = ["Year", "Month"]

# Delivery bookkeeping columns.
INGEST_FILE = "ingest_file"
INGESTED_AT = "ingested_at"

# Model names the delay job trains: ridge regression, boosted trees, random-forest
# regression and random-forest classification.
MODEL_NAMES = ("lr", "gbtr", "rfr", "rfc")
CLASSIFICATION_MODELS = ("rfc",)

# Correlation threshold of the flight job, and the library default.
FLIGHT_THRESHOLD = 0.20
DEFAULT_THRESHOLD = 0.3

# Seed of the hash split and the tree learners; 0.7 of 2**32 is the training cut.
SPLIT_SEED = 42
TRAIN_FRACTION = 0.7
