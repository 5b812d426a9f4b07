"""Definitions of the four clinical resources.

Each definition maps flat columns to their paths in the nested record. The bronze schema,
the flattening, the history keys and the quality checks are all derived from it.
"""

import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wardhouse.functions.json_text import parse_strict_variant, get_variant_string
from wardhouse.functions.paths import extract_path, path_schema
from wardhouse.functions.times import parse_date, parse_instant
from wardhouse.operators.history import END_AT_COL, START_AT_COL, Versioning
from wardhouse.operators.schemas import merge_types

_AUDIT_TYPES = {
    "extraction_timestamp": TimestampType(),
    "api_url_or_params": StringType(),
    "_rescued_data": StringType(),
}
AUDIT_COLUMNS = tuple(_AUDIT_TYPES)

_TIME_PARSERS = {TimestampType(): parse_instant, DateType(): parse_date}


@dataclass(frozen=True)
class Attribute:
    """A flat column and its source path in the nested record."""

    name: str
    path: str
    data_type: DataType = StringType()

    @property
    def is_time(self) -> bool:
        """Whether this is a date or timestamp, which arrives as an ISO 8601 string."""
        return self.data_type in _TIME_PARSERS

    @property
    def schema(self) -> StructType:
        """The nested schema required to read this attribute."""
        return path_schema(self.path, StringType() if self.is_time else self.data_type)

    def column(self) -> Column:
        """Return the typed column, which is null where the value is missing or unparseable."""
        raw_value = extract_path(self.path)
        if self.is_time:
            return _TIME_PARSERS[self.data_type](raw_value).alias(self.name)
        # A redundant alias can prevent Spark from reusing a shuffle across branches of a plan.
        return raw_value if self.name == self.path else raw_value.alias(self.name)


UPDATED_AT = Attribute("updated_at", "meta.lastUpdated", TimestampType())


@dataclass(frozen=True)
class Fallback:
    """A fallback path into the rescued data for a string ``column`` whose source field has moved.

    ``rescued_path`` is a key of ``_rescued_data``, and ``within`` is a path relative to its value,
    such as ``[0].display``. Only JSON string values are used.
    """

    resource_type: str
    column: str
    rescued_path: str
    within: str = ""

    def value(self) -> Column:
        path = f'$["{self.rescued_path}"]{self.within}'
        return get_variant_string(parse_strict_variant(F.col("_rescued_data")), path)

    @staticmethod
    def to_json(fallbacks: Sequence["Fallback"]) -> str:
        return json.dumps([astuple(fallback) for fallback in fallbacks])

    @staticmethod
    def from_json(text: str) -> list["Fallback"]:
        return [Fallback(*fields) for fields in json.loads(text or "[]")]


@dataclass(frozen=True)
class Resource:
    """A resource type. ``bronze_only`` attributes are typed on load but not flattened."""

    name: str
    attributes: tuple[Attribute, ...]
    bronze_only: tuple[Attribute, ...] = ()
    fallbacks: tuple[Fallback, ...] = ()

    @property
    def slug(self) -> str:
        """The lowercase name used in table and column names."""
        return self.name.lower()

    @property
    def key(self) -> str:
        """The name of the flat id column."""
        return f"{self.slug}_id"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.slug}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.slug}"

    @property
    def attribute_names(self) -> list[str]:
        """The names of the flat attribute columns."""
        return [attribute.name for attribute in self.attributes]

    @property
    def versioning(self) -> Versioning:
        """The version ordering: by source update time, with ties broken by the latest load."""
        return Versioning((self.key,), UPDATED_AT.name, ("extraction_timestamp",))

    @property
    def schema(self) -> StructType:
        """The nested schema of all known fields."""
        all_attributes = [*self._identity, *self.attributes, *self.bronze_only]
        return reduce(merge_types, (attribute.schema for attribute in all_attributes))

    @property
    def bronze_columns(self) -> list[str]:
        """The bronze columns that ``flatten`` reads."""
        top_level_cols = (
            attribute.schema.names[0]
            for attribute in [*self._identity, *self.attributes]
        )
        return [*dict.fromkeys(top_level_cols), *AUDIT_COLUMNS]

    def flat_schema(self) -> StructType:
        """Return the output schema of ``flatten``."""
        column_types = {
            a.name: a.data_type for a in [*self._identity, *self.attributes]
        } | _AUDIT_TYPES
        return StructType(
            [StructField(name, data_type) for name, data_type in column_types.items()]
        )

    def history_schema(self) -> StructType:
        """Return the schema of the silver table."""
        return (
            self.flat_schema()
            .add(START_AT_COL, TimestampType())
            .add(END_AT_COL, TimestampType())
        )

    def flatten(
        self,
        bronze: DataFrame,
        through: str | None = None,
        extra: Sequence[Column] = (),
    ) -> DataFrame:
        """Flatten each bronze row, batch or streaming, taking the first element of arrays.

        ``through`` prunes all columns after the named one, except the load timestamp.
        Duplicates are ranked column by column, so later columns cannot affect the values of earlier
        ones, and reports that do not use them can skip reading and shuffling them. ``extra``
        columns come last for the same reason.
        """
        selected_attributes, audit_cols = [
            *self._identity,
            *self.attributes,
        ], AUDIT_COLUMNS
        if through is not None:
            last_index = [attribute.name for attribute in selected_attributes].index(
                through
            )
            selected_attributes, audit_cols = (
                selected_attributes[: last_index + 1],
                self.versioning.tiebreak,
            )
        return bronze.select(
            *map(self._column, selected_attributes), *audit_cols, *extra
        )

    def with_fallbacks(self, fallbacks: Sequence[Fallback]) -> "Resource":
        """Return a copy that fills nulls using the ``fallbacks`` for this resource type."""
        resource_fallbacks = tuple(
            fallback for fallback in fallbacks if fallback.resource_type == self.name
        )
        string_cols = {a.name for a in self.attributes if a.data_type == StringType()}
        if (
            invalid_cols := {fallback.column for fallback in resource_fallbacks}
            - string_cols
        ):
            raise ValueError(
                f"{self.name} has no text column {', '.join(sorted(invalid_cols))}"
            )
        return replace(self, fallbacks=resource_fallbacks)

    def _column(self, attribute: Attribute) -> Column:
        fallback_values = [
            fallback.value()
            for fallback in self.fallbacks
            if fallback.column == attribute.name
        ]
        primary_value = attribute.column()
        return (
            F.coalesce(primary_value, *fallback_values).alias(attribute.name)
            if fallback_values
            else primary_value
        )

    @property
    def _identity(self) -> list[Attribute]:
        return [Attribute(self.key, "id"), UPDATED_AT]


PATIENT = Resource(
    "Patient",
    (
        Attribute("last_name", "name[0].family"),
        Attribute("first_name", "name[0].given[0]"),
        Attribute("birth_date", "birthDate", DateType()),
        Attribute("gender", "gender"),
        Attribute("is_active", "active", BooleanType()),
        Attribute("is_deceased", "deceasedBoolean", BooleanType()),
        Attribute("marital_status", "maritalStatus.text"),
        Attribute("primary_phone_or_email", "telecom[0].value"),
        Attribute("city", "address[0].city"),
        Attribute("state", "address[0].state"),
        Attribute("country", "address[0].country"),
        Attribute("postal_code", "address[0].postalCode"),
        Attribute("primary_language", "communication[0].language.text"),
    ),
)

ENCOUNTER = Resource(
    "Encounter",
    (
        Attribute("status", "status"),
        Attribute("patient_reference", "subject.reference"),
        Attribute("practitioner_reference", "participant[0].individual.reference"),
        Attribute("encounter_class", "class.display"),
        Attribute("encounter_type", "type[0].text"),
        Attribute("primary_reason", "reasonCode[0].coding[0].display"),
        Attribute("admit_source", "hospitalization.admitSource.coding[0].display"),
        Attribute(
            "discharge_disposition",
            "hospitalization.dischargeDisposition.coding[0].display",
        ),
        Attribute("admission_time", "period.start", TimestampType()),
        Attribute("discharge_time", "period.end", TimestampType()),
    ),
)

CONDITION = Resource(
    "Condition",
    (
        Attribute("patient_reference", "subject.reference"),
        Attribute("encounter_reference", "encounter.reference"),
        Attribute("clinical_status", "clinicalStatus.coding[0].code"),
        Attribute("verification_status", "verificationStatus.coding[0].code"),
        Attribute("severity", "severity.coding[0].display"),
        Attribute("condition_name", "code.coding[0].display"),
        Attribute("onset_time", "onsetDateTime", TimestampType()),
        Attribute("recorded_time", "recordedDate", TimestampType()),
    ),
)

_QUANTITY = Attribute("value_numeric", "valueQuantity.value", DoubleType())
_COMPONENT = Attribute(
    "component_value", "component[0].valueQuantity.value", DoubleType()
)

OBSERVATION = Resource(
    "Observation",
    (
        Attribute("status", "status"),
        Attribute("patient_reference", "subject.reference"),
        Attribute("encounter_reference", "encounter.reference"),
        Attribute("category_name", "category[0].coding[0].display"),
        Attribute("observation_name", "code.coding[0].display"),
        Attribute("effective_timestamp", "effectiveDateTime", TimestampType()),
        Attribute("issued_timestamp", "issued", TimestampType()),
        _QUANTITY,
        Attribute("value_text", "valueString"),
        Attribute("value_boolean", "valueBoolean", BooleanType()),
    ),
    bronze_only=(_COMPONENT,),
)

RESOURCES = (PATIENT, ENCOUNTER, CONDITION, OBSERVATION)
RESOURCE_TYPES = tuple(resource.name for resource in RESOURCES)

# Quantities are doubles even when schema inference sees only integers.
QUANTITY_HINTS = merge_types(_QUANTITY.schema, _COMPONENT.schema)

# Fallbacks for fields that source servers are known to have moved.
MOVED_FIELDS = (
    Fallback("Patient", "marital_status", "maritalStatus.coding", "[0].display"),
    Fallback("Encounter", "encounter_class", "class", "[0].display"),
    Fallback("Condition", "severity", "severity.text"),
    Fallback("Condition", "clinical_status", "clinicalStatus"),
)
