"""Column name helpers. Survey headers may contain spaces, dots or any other character."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-width match before every uppercase letter, except at the start of the string.
WORD_BOUNDARY = "(?<!^)(?=[A-Z])"


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so that Spark treats it as a literal identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def snake_case(text: Column | str) -> Column:
    """Convert to snake case: ``DevType`` becomes ``dev_type`` and ``IDE`` becomes ``i_d_e``."""
    return F.lower(F.regexp_replace(text, WORD_BOUNDARY, "_"))
