"""Analytics on price history, data quality and request demand.

DataFrame arguments are named after their dataset: ``points`` are raw downloaded rows, ``current``
comes from :mod:`spotgrid.operators.points`, and ``steps``, ``curves``, ``hourly`` and ``daily``
come from :mod:`spotgrid.operators.curves`. Windows partitioned only by zone process at most a row
or two per day; finer-grained data is also partitioned by day or month.
"""
