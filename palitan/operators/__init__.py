"""DataFrame-to-DataFrame transformations that do not read or write tables.

Most are lazy. Those that size a join or iterate eagerly checkpoint an intermediate result.

Rate data passes through three stages, and arguments are named accordingly:

``loads``
    The raw log, with any number of rows per pair and date.
``quotes``
    One valid row per pair and quoted date.
``series``
    One row per pair and calendar day, with gaps filled.

Loads are deduplicated into quotes with a partial aggregation before any grouping by pair. A window
partitioned by pair therefore holds at most one row per day, however skewed the raw log is.
"""
