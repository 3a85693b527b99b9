"""Helpers for column names and DDL strings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def to_schema_ddl(fields: Mapping[str, str]) -> str:
    """Build a schema DDL string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in fields.items()
    )


def to_struct_ddl(fields: Mapping[str, str]) -> str:
    """Build a struct DDL string from a mapping of field names to types."""
    return f"struct<{to_schema_ddl(fields)}>"


def normalize_column_names(names: Iterable[str]) -> list[str]:
    """Convert names to unique snake_case: ``re-export`` becomes ``re_export`` and ``rgDesc`` becomes ``rg_desc``."""
    normalized: list[str] = []
    for original in names:
        base_name = (
            re.sub(r"[\W_]+|(?<=[a-z])(?=[A-Z])", "_", original).strip("_").lower()
            or "x"
        )
        name, suffix = base_name, 1
        while name in normalized:
            suffix += 1
            name = f"{base_name}_{suffix}"
        normalized.append(name)
    return normalized
