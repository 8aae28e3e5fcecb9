"""Dataset definitions that map events to silver and serving columns. Adding a dataset only requires a JSON file."""

from matchlake.datasets.config import (
    REMEDY_USE_CONFIG,
    STANDARD,
    Dataset,
    DatasetColumn,
    Transform,
    load_datasets,
)
from matchlake.datasets.transforms import TRANSFORMS

__all__ = [
    "REMEDY_USE_CONFIG",
    "STANDARD",
    "TRANSFORMS",
    "Dataset",
    "DatasetColumn",
    "Transform",
    "load_datasets",
]
