"""Column expressions that format results as human-readable labels and lists."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_position,
    coalesce,
    collect_set,
    get,
    initcap,
    lit,
    map_from_arrays,
    max_by,
    translate,
    try_element_at,
    when,
)

from duewatch.functions.values import as_column

SEVERITIES = ("ok", "watch", "escalate")


def position_in(value: Column | str, names: Sequence[str]) -> Column:
    """Return the 1-based position of a value in ``names``, for use as a sort key."""
    return array_position(lit(list(names)), as_column(value))


def item_at(items: Sequence, index: Column | str) -> Column:
    """Return the item at a 0-based index of a literal list, or null for a null or negative index."""
    return get(lit(list(items)), as_column(index))


def lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up a key in a literal mapping, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def display_name(name: Column | str, display_names: Mapping[str, str]) -> Column:
    """Look up a display name, falling back to the title-cased name with underscores replaced by spaces."""
    return coalesce(lookup(name, display_names), initcap(translate(name, "_", " ")))


def concat_names(
    name: Column, ordered_names: Sequence[str], separator: str = ","
) -> Column:
    """Aggregate: concatenate the ``ordered_names`` present in the group, in order. Return an empty string if none."""
    present_names = collect_set(when(name.isin(list(ordered_names)), name))
    return array_join(
        array_intersect(lit(list(ordered_names)), present_names), separator
    )


def severity(escalate: Column, watch: Column) -> Column:
    """Return 'escalate', 'watch' or 'ok'. A null condition is treated as false."""
    return when(escalate, "escalate").when(watch, "watch").otherwise("ok")


def max_severity(level: Column | str) -> Column:
    """Aggregate: return the highest severity in the group."""
    return max_by(level, position_in(level, SEVERITIES))
