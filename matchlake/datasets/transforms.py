"""DataFrame transforms that a dataset definition can reference by name."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from matchlake.functions.zones import zone_json


def normalize_zone(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Serialize arrays of zone names to JSON strings. String columns are left unchanged."""
    array_columns = {
        field.name for field in rows.schema if isinstance(field.dataType, ArrayType)
    }
    string_exprs = {
        name: zone_json(name) if name in array_columns else F.col(name).cast("string")
        for name in columns
    }
    return rows.withColumns(string_exprs)


TRANSFORMS: dict[str, Callable[[DataFrame, Sequence[str]], DataFrame]] = {
    "normalize_zone": normalize_zone
}
