"""A PySpark warehouse for nested, changing clinical records."""

from wardhouse.resources import (
    CONDITION,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    RESOURCES,
    Fallback,
    Resource,
)
from wardhouse.session import build_session
from wardhouse.sources.tables import Database
from wardhouse.warehouse import Warehouse

__all__ = [
    "CONDITION",
    "ENCOUNTER",
    "OBSERVATION",
    "PATIENT",
    "RESOURCES",
    "Database",
    "Fallback",
    "Resource",
    "Warehouse",
    "build_session",
]
