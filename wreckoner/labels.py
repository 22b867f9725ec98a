"""Categorical labels used in the collision records.

Comparisons are exact: they are case-sensitive and do not trim surrounding spaces.
"""

# Labels matched by equality.
MALE = "MALE"
FEMALE = "FEMALE"
YES = "Y"
AIRBAG_NOT_DEPLOYED = "NOT DEPLOYED"
UNLICENSED = "UNLICENSED"
DRIVING_LICENCES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
POLICE_MOTORCYCLE = "POLICE MOTORCYCLE"
TWO_WHEELERS = ("MOTORCYCLE", POLICE_MOTORCYCLE)

# Keywords matched as substrings to identify a category of labels.
DRIVER = "DRIVER"
LICENCE_CLASS = "CLASS"
CAR = "CAR"
ALCOHOL = "ALCOHOL"
SPEED = "SPEED"
INSURANCE = "INSURANCE"

# The vehicle damage scale; a label's index is its damage level.
DAMAGE_SCALE = (
    "NO DAMAGE",
    "DAMAGED 1",
    "DAMAGED 2",
    "DAMAGED 3",
    "DAMAGED 4",
    "DAMAGED 5",
    "DAMAGED 6",
    "DAMAGED 7 HIGHEST",
)
SEVERE_DAMAGE_LEVEL = 5

# Placeholder values. These are strings, not nulls, and each job decides which to exclude.
NA = "NA"
UNKNOWN = "UNKNOWN"
NONE = "NONE"
NOT_REPORTED = "NOT REPORTED"
PLACEHOLDER_LABELS = (NA, UNKNOWN, NONE, NOT_REPORTED)
MISSING_VALUE_LABELS = (NA, UNKNOWN, NOT_REPORTED)
NO_CHARGE_LABELS = (*PLACEHOLDER_LABELS, "PENDING")
UNKNOWN_LABELS = (NA, UNKNOWN)
# The double space in the last label matches the source data.
UNKNOWN_BODY_STYLES = (NA, UNKNOWN, NOT_REPORTED, "OTHER  (EXPLAIN IN NARRATIVE)")

# Amendment operation types.
UPSERT = "UPSERT"
DELETE = "DELETE"
