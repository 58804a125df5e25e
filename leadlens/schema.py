"""The customer schema and conventions shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple


class Field(NamedTuple):
    """A customer column: its name in tables, its SQL type and its name in CSV files and forms."""

    name: str
    dtype: str
    csv_name: str


FEATURE_FIELDS = (
    Field("age", "int", "Age"),
    Field("type_of_contact", "string", "TypeofContact"),
    Field("city_tier", "int", "CityTier"),
    Field("duration_of_pitch", "double", "DurationOfPitch"),
    Field("occupation", "string", "Occupation"),
    Field("gender", "string", "Gender"),
    Field("number_of_person_visiting", "int", "NumberOfPersonVisiting"),
    Field("number_of_followups", "double", "NumberOfFollowups"),
    Field("product_pitched", "string", "ProductPitched"),
    Field("preferred_property_star", "double", "PreferredPropertyStar"),
    Field("marital_status", "string", "MaritalStatus"),
    Field("number_of_trips", "double", "NumberOfTrips"),
    Field("passport", "int", "Passport"),
    Field("pitch_satisfaction_score", "int", "PitchSatisfactionScore"),
    Field("own_car", "int", "OwnCar"),
    Field("number_of_children_visiting", "double", "NumberOfChildrenVisiting"),
    Field("designation", "string", "Designation"),
    Field("monthly_income", "double", "MonthlyIncome"),
)
REQUIRED_FIELDS = (
    Field("customer_id", "bigint", "CustomerID"),
    Field("prod_taken", "int", "ProdTaken"),
    *FEATURE_FIELDS,
)
CSV_TO_COLUMN_NAME = {f.csv_name: f.name for f in REQUIRED_FIELDS}

LABEL = "prod_taken"
FEATURES = tuple(f.name for f in FEATURE_FIELDS)
NUMERIC_FEATURES = tuple(f.name for f in FEATURE_FIELDS if f.dtype != "string")
TEXT_FEATURES = tuple(f.name for f in FEATURE_FIELDS if f.dtype == "string")

# Available only after a customer has been contacted.
PITCH_FEATURES = (
    "duration_of_pitch",
    "number_of_followups",
    "product_pitched",
    "pitch_satisfaction_score",
)
PRE_CONTACT_FEATURES = tuple(name for name in FEATURES if name not in PITCH_FEATURES)

# Available packages, in the order they appear on the form.
PRODUCTS = ("Basic", "Standard", "Deluxe", "Super Deluxe", "King")

# Alternative spellings mapped to the form's canonical categories.
GENDER_SYNONYMS = {"Fe Male": "Female", "FeMale": "Female"}
MARITAL_SYNONYMS = {"Unmarried": "Single"}

SEED = 42
FOLDS = 3


@dataclass(frozen=True)
class TableSpec:
    """Specification of a customer table. All columns except the label and identifiers are features.

    `multi_line` indicates that values may contain line breaks when the table is delivered as CSV.
    """

    label: str
    identifiers: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    synonyms: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    multi_line: bool = False


TABLE_SPEC = TableSpec(
    label=LABEL,
    identifiers=("row_no", "customer_id"),
    required=tuple(f.name for f in REQUIRED_FIELDS),
    synonyms={"gender": GENDER_SYNONYMS, "marital_status": MARITAL_SYNONYMS},
)
CSV_SPEC = TableSpec(
    label="ProdTaken",
    identifiers=("Unnamed: 0", "CustomerID"),
    required=tuple(f.csv_name for f in REQUIRED_FIELDS),
    synonyms={"Gender": GENDER_SYNONYMS, "MaritalStatus": MARITAL_SYNONYMS},
)


class SchemaError(ValueError):
    """Raised when a table is missing columns that a job requires."""
