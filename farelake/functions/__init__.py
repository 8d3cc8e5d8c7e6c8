"""Column expressions. All use built-in Spark functions and run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(column: Column | str) -> Column:
    """Coerce a column or column name to a Column, as built-in Spark functions do."""
    return col(column) if isinstance(column, str) else column
