"""Schema enforcement and evolution for writes to an existing table."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql.types import StructField, StructType

EXTRA_COLUMN = "extra_column"
TYPE_MISMATCH = "type_mismatch"
MISSING_REQUIRED = "missing_required"


class SchemaDifference(NamedTuple):
    column: str
    kind: str


class SchemaMismatchError(ValueError):
    """A write was rejected because of the schema mismatches listed in ``differences``."""

    def __init__(self, differences: Sequence[SchemaDifference]):
        self.differences = list(differences)
        reasons = ", ".join(f"{kind} {column}" for column, kind in differences)
        super().__init__(f"The rows do not fit the stored schema: {reasons}")


def with_required_columns(
    schema: StructType, required: Collection[str] = ()
) -> StructType:
    """Return the schema with the ``required`` columns non-nullable and all others nullable."""
    return StructType(
        [StructField(f.name, f.dataType, f.name not in required) for f in schema]
    )


def diff_schemas(existing: StructType, incoming: StructType) -> list[SchemaDifference]:
    """Compare two schemas by column name, ignoring missing nullable columns."""
    incoming_types = {field.name: field.dataType.simpleString() for field in incoming}
    differences = [
        SchemaDifference(name, EXTRA_COLUMN)
        for name in incoming_types
        if name not in existing.names
    ]
    for field in existing:
        if field.name not in incoming_types:
            if not field.nullable:
                differences.append(SchemaDifference(field.name, MISSING_REQUIRED))
        elif incoming_types[field.name] != field.dataType.simpleString():
            differences.append(SchemaDifference(field.name, TYPE_MISMATCH))
    return differences


def reconcile_schema(
    existing: StructType, incoming: StructType, evolve: bool
) -> StructType:
    """Return the table schema after a write. ``evolve`` allows new columns but no other changes."""
    differences = diff_schemas(existing, incoming)
    violations = [
        diff for diff in differences if not (evolve and diff.kind == EXTRA_COLUMN)
    ]
    if violations:
        raise SchemaMismatchError(violations)
    new_fields = [
        field
        for field in with_required_columns(incoming)
        if field.name not in existing.names
    ]
    return StructType([*existing, *new_fields])
