"""Load and validate dataset definitions. An invalid definition fails here, before any job writes output."""

import json
import re
from dataclasses import dataclass
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql.types import StructType

from matchlake.datasets.transforms import TRANSFORMS
from matchlake.errors import MissingSourceError
from matchlake.sources.schemas import EVENT, field_type, struct

SERVING_TYPES = (
    "string",
    "boolean",
    "smallint",
    "int",
    "bigint",
    "double",
    "timestamp",
)


def _validate_identifiers(*names: str) -> None:
    for name in names:
        if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
            raise ValueError(
                f"{name!r} is not a plain name of letters, digits and underscores"
            )


@dataclass(frozen=True)
class DatasetColumn:
    """A column definition: its name, the dotted path of its source event field, and its serving type."""

    name: str
    source: str
    type: str

    def __post_init__(self) -> None:
        _validate_identifiers(self.name, *self.source.split("."))
        if self.type not in SERVING_TYPES:
            raise ValueError(
                f"Column {self.name} has type {self.type!r}; choose from {', '.join(SERVING_TYPES)}"
            )


@dataclass(frozen=True)
class Transform:
    """A registered transform and the columns that it applies to."""

    name: str
    columns: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        _validate_identifiers(*self.columns)
        if self.name not in TRANSFORMS:
            raise ValueError(
                f"No transform is named {self.name!r}; choose from {', '.join(TRANSFORMS)}"
            )


@dataclass(frozen=True)
class Dataset:
    """The definition of a flat table of events whose type exactly matches `tag`."""

    name: str
    tag: str
    columns: tuple[DatasetColumn, ...]
    transforms: tuple[Transform, ...] = ()

    def __post_init__(self) -> None:
        _validate_identifiers(self.name)

    @property
    def silver_schema(self) -> StructType:
        """The silver layer schema, in which each column has the type of its source event field."""
        column_types = {
            column.name: field_type(EVENT, column.source) for column in self.columns
        }
        if unresolved := [
            name for name, data_type in column_types.items() if data_type is None
        ]:
            raise ValueError(
                f"The event schema lacks the sources of {', '.join(unresolved)} in dataset {self.name}"
            )
        return struct(**column_types)


def load_datasets(path: str | Traversable) -> dict[str, Dataset]:
    """Load the datasets from a config file, keyed by name and in file order."""
    config_file = Path(path) if isinstance(path, str) else path
    if not config_file.is_file():
        raise MissingSourceError(f"No dataset configuration at {config_file}")
    return {
        entry["name"]: Dataset(
            entry["name"],
            entry["tag"],
            tuple(DatasetColumn(**column) for column in entry["columns"]),
            tuple(
                Transform(step["name"], tuple(step.get("columns", ())))
                for step in entry.get("transforms", ())
            ),
        )
        for entry in json.loads(config_file.read_text(encoding="utf-8"))["datasets"]
    }


STANDARD = load_datasets(files(__package__) / "standard.json")
REMEDY_USE_CONFIG = files(__package__) / "remedy_use.json"
