"""Column expressions that use only Spark built-in functions and never raise on invalid data."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

ColumnOrName = Column | str


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
