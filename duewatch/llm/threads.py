"""Reading order in forests of replies, however deep or wide, with built-in functions only.

The few links of an ordinary topic are gathered in one row, and sorted there by the paths that lead to them.

Larger ones stay spread out. A walk round a tree stops at a message once on entering it and once after each of its
replies. Every stop knows the stop before it, so the walks are linked lists, and pointer jumping sums along them in a
logarithmic number of joins (Tarjan and Vishkin, 1985). Each stop is asked for by at most one other, so none of these
joins has a hot key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from duewatch.llm.columns import evaluate_once
from duewatch.operators.joins import with_group_count
from duewatch.operators.ordering import with_blockwise_row_numbers
from duewatch.sources.storage import materialize

MAX_COLLECTED_EDGES = 1_000


def _root_paths(links: Column) -> Column:
    """For each link of a list in which parents come first, the indexes of the links from its root down to itself."""

    def parent_indexes(messages: Column) -> Column:
        return transform(
            links["parent"],
            lambda parent: array_position(messages, parent).cast("int") - 1,
        )

    def extended(paths: Column, parent: Column) -> Column:
        to_parent = coalesce(get(paths, parent), array().cast("array<int>"))
        return array_append(paths, array_append(to_parent, size(paths)))

    return aggregate(
        evaluate_once(links["message"], parent_indexes),
        array().cast("array<array<int>>"),
        extended,
    )


def _order_by_paths(scoped: DataFrame) -> DataFrame:
    links = col("links")

    def placed(path: Column, link: Column) -> Column:
        root = links[path[0]]["parent"]
        depth = size(path).cast("long")
        return struct(
            path.alias("path"),
            link.withField("root", root).withField("depth", depth).alias("place"),
        )

    places = sort_array(zip_with(_root_paths(links), links, placed))["place"]
    position = (
        row_number()
        .over(Window.partitionBy("scope", "col.root").orderBy("pos"))
        .cast("long")
    )
    return (
        scoped.groupBy("scope")
        .agg(sort_array(collect_list(struct("message", "parent"))).alias("links"))
        .select("scope", posexplode_outer(places))
        .select("col.*", position.alias("position"))
    )


def _tour_node(message: str, replies_seen: Column) -> Column:
    return struct(
        col(message).alias("message"), replies_seen.cast("long").alias("seen")
    )


def _build_euler_tours(links: DataFrame) -> DataFrame:
    """Every stop but the first of each walk, the stop ``before`` it, and what that step adds to position and depth."""
    replies = with_blockwise_row_numbers(
        links, ["parent"], ["message"], "number", "siblings"
    )
    answered = replies.filter("number = 1").selectExpr(
        "parent AS message", "siblings AS answers"
    )
    down = struct(
        _tour_node("message", lit(0)),
        _tour_node("parent", col("number") - 1),
        lit(1),
        lit(1),
        "parent",
    )
    last = _tour_node("message", coalesce("answers", lit(0)))
    up = struct(_tour_node("parent", col("number")), last, lit(0), lit(-1), "parent")
    steps = replies.join(answered, "message", "left").select(inline(array(down, up)))
    steps = steps.toDF("stop", "before", "position", "depth", "parent")
    sums = {name: col(name).cast("long") for name in ("position", "depth")}
    return steps.withColumns(sums | {"done": lit(False)})


def _jump_pointers(stops: DataFrame) -> DataFrame:
    """Each stop looks twice as far back. It is done when it looks at the start of its walk, which has no row."""
    earlier = stops.select(
        col("stop").alias("before"),
        struct("before", "position", "depth", "done").alias("far"),
    )
    jumped = stops.filter("NOT done").join(earlier, "before", "left")
    changes = {
        name: col(name) + coalesce(f"far.{name}", lit(0))
        for name in ("position", "depth")
    }
    changes |= {
        "before": coalesce("far.before", "before"),
        "done": coalesce("far.done", lit(True)),
    }
    return jumped.withColumns(changes).select(*stops.columns)


def _order_by_euler_tours(links: DataFrame) -> DataFrame:
    moving = materialize(_build_euler_tours(links))
    settled = moving.limit(0)
    while not moving.isEmpty():
        jumped = materialize(_jump_pointers(moving.union(settled)))
        moving = jumped.filter("NOT done")
        settled = settled.union(jumped.filter("done"))
    entered = settled.filter("stop.seen = 0")
    return entered.selectExpr(
        "stop.message", "parent", "before.message AS root", "depth", "position"
    )


def reading_order(
    links: DataFrame, scope: Column, max_gathered: int = MAX_COLLECTED_EDGES
) -> DataFrame:
    """Add to ``(message, parent)`` the ``root`` of the tree, the ``depth`` below it and the ``position`` in it.

    A root has position 0 and no row. A message follows its parent, and comes with all replies below it before its
    next larger sibling.

    The links are read more than once. They must name a message once, with a parent that sorts before it, and a tree
    must lie within one ``scope``. Scopes of up to ``max_gathered`` links take the short way, to the same result.
    """
    scoped = links.withColumn("scope", struct(scope))
    is_large = col("count") > max_gathered
    if not scoped.groupBy("scope").count().filter(is_large).count():
        return _order_by_paths(scoped)
    counted = materialize(with_group_count(scoped, "scope", "message", "count"))
    large = counted.filter(is_large).select(*links.columns)
    return _order_by_paths(counted.filter(~is_large)).unionByName(
        _order_by_euler_tours(large)
    )
