"""Window frame helpers."""

from pyspark.sql import Window, WindowSpec


def preceding_rows(window: WindowSpec) -> WindowSpec:
    """Restrict an ordered window's frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)
