"""Load, validate, report on and back up related tables with Apache Spark."""

from tablewarden.company import COMPANY
from tablewarden.runtime.session import build_session
from tablewarden.schema import Field, ForeignKey, OnDelete, Schema, Table
from tablewarden.sources.dataset import Dataset

__all__ = [
    "COMPANY",
    "Dataset",
    "Field",
    "ForeignKey",
    "OnDelete",
    "Schema",
    "Table",
    "build_session",
]
