"""Expressions on arrays of bounded length."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def collect_in_order(value: str, order_by: str) -> Column:
    """Collect a group's values into an array sorted by ``order_by``. Group size must be bounded."""
    return expr(
        f"sort_array(collect_list(struct({order_by} AS place, {value} AS item))).item"
    )


def search_sorted_right(sorted_array: str, value: str, max_length: int) -> Column:
    """Count the elements <= ``value`` in an ascending array, using binary search."""
    steps = ", ".join(
        str(2**power) for power in reversed(range(max_length.bit_length()))
    )
    return expr(
        f"""aggregate(array({steps}), 0,
            (n, step) -> IF(get({sorted_array}, n + step - 1) <= {value}, n + step, n))"""
    )
