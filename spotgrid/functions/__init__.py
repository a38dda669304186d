"""Column expressions that use only built-in Spark functions, with no Python UDFs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column`` if needed, as ``pyspark.sql.functions`` does."""
    return F.col(value) if isinstance(value, str) else value
