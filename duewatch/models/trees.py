"""Fitted tree ensembles, applied as Arrow UDFs.

Thousands of nested ``CASE`` expressions exceed JVM compilation limits, so trees are broadcast
and evaluated with NumPy. Scoring needs no shuffle and works on both batch and streaming DataFrames.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from duewatch.errors import SizeLimitError
from duewatch.functions.matrices import as_matrix
from duewatch.models.leaves import Leaves
from duewatch.models.routes import Routes

# About 200 MB of arrays.
MAX_BROADCAST_NODES = 5_000_000


@dataclass(frozen=True)
class TreeEnsemble:
    """Decision trees over ``width`` features, stored as flat node arrays.

    A prediction is the sum of leaf values divided by ``divisor``. Values above a node's ``threshold`` go to the second
    of its ``children``, and a leaf points to itself. ``cover`` is the training weight that reached the node.
    """

    width: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    divisor: int

    @classmethod
    def from_nodes(
        cls, nodes: pa.StructArray, features: Sequence[str]
    ) -> "TreeEnsemble":
        """Deserialise nodes in the model package schema into a forest that averages its trees."""

        def get_column(name: str, fill_value: float) -> np.ndarray:
            return nodes.field(name).fill_null(fill_value).to_numpy()

        def get_keys(name: str) -> np.ndarray:
            return (get_column("tree", 0).astype(np.int64) << 32) + get_column(name, 0)

        order = np.argsort(get_keys("node"))
        children = [
            order[get_keys("node")[order].searchsorted(get_keys(side))]
            for side in ("left_node", "right_node")
        ]
        is_leaf = nodes.field("feature").is_null().to_numpy(zero_copy_only=False)
        roots = order[get_column("node", 0)[order] == 0]
        return cls(
            width=len(features),
            roots=roots,
            feature=pc.index_in(nodes.field("feature"), pa.array(features))
            .fill_null(0)
            .to_numpy(),
            threshold=get_column("threshold", np.inf),
            children=np.where(is_leaf, np.arange(len(nodes)), children).T.copy(),
            cover=get_column("cover", 0.0),
            value=get_column("probability", 0.0),
            divisor=len(roots),
        )

    @classmethod
    def joined(cls, ensembles: Iterable["TreeEnsemble"]) -> "TreeEnsemble":
        """Concatenate the ensembles, in order, into one forest that averages its trees."""
        arrays = {
            name: []
            for name in ("roots", "children", "feature", "threshold", "cover", "value")
        }
        offset = 0
        for ensemble in ensembles:
            for name, chunks in arrays.items():
                chunk = getattr(ensemble, name)
                chunks.append(
                    chunk.astype(np.int32) + offset
                    if name in ("roots", "children")
                    else chunk
                )
            offset = offset + len(ensemble.value)
            width = ensemble.width
        for name in arrays:
            arrays[name] = np.concatenate(arrays[name])
        return cls(width=width, divisor=len(arrays["roots"]), **arrays)

    def to_nodes(self, features: Sequence[str]) -> pa.StructArray:
        """Serialise the nodes to the model package schema, numbering each tree's nodes from 0 at the root."""
        tree, node = map(np.concatenate, zip(*self._levels(), strict=True))
        order = np.argsort(tree, kind="stable")
        tree, node = tree[order], node[order]
        local_ids = np.zeros(len(self.value), np.int32)
        local_ids[node] = np.arange(len(node)) - tree.searchsorted(tree)
        is_leaf = self.children[node, 0] == node
        columns = {
            "tree": pa.array(tree, pa.int32()),
            "node": pa.array(local_ids[node]),
            "feature": pa.array(features).take(
                pa.array(self.feature[node], mask=is_leaf)
            ),
            "threshold": pa.array(self.threshold[node], mask=is_leaf),
            "left_node": pa.array(local_ids[self.children[node, 0]], mask=is_leaf),
            "right_node": pa.array(local_ids[self.children[node, 1]], mask=is_leaf),
            "cover": pa.array(self.cover[node], pa.float64()),
            "probability": pa.array(self.value[node], mask=~is_leaf),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the tree and node indices of each level in breadth-first order. Siblings are adjacent."""
        tree = np.arange(len(self.roots))
        node = self.roots
        while len(node):
            yield tree, node
            is_split = self.children[node, 0] != node
            tree = tree[is_split].repeat(2)
            node = self.children[node[is_split]].ravel()

    @cached_property
    def routes(self) -> Routes:
        """The bit-packed representation of the ensemble, used for scoring."""
        depths = np.zeros(len(self.roots), int)
        for depth, (tree, _) in enumerate(self._levels()):
            depths[tree] = depth
        (left, right), roots, order = self.children.T, self.roots, slice(None)
        if not np.array_equal(
            right, left + (left != np.arange(len(left), dtype=left.dtype))
        ):
            order = np.concatenate([node for _, node in self._levels()])
            roots = np.arange(len(roots))
            is_split = left[order] != order
            left = np.where(
                is_split,
                len(roots) + 2 * np.cumsum(is_split) - 2,
                np.arange(len(order)),
            )
        nodes = self.feature[order], self.threshold[order], left
        return Routes.of(
            self.width,
            *nodes,
            value=self.value[order],
            roots=roots,
            depths=depths,
            divisor=self.divisor,
        )

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return self.routes.predict(rows)

    @cached_property
    def leaves(self) -> Leaves:
        """The ensemble as lower and upper feature bounds per leaf, used to explain predictions."""
        lower, upper, ratio = (
            np.full((len(self.roots), self.width), initial)
            for initial in (-np.inf, np.inf, 1.0)
        )
        leaves_by_level = []
        for tree, node in self._levels():
            is_leaf = self.children[node, 0] == node
            leaves_by_level.append(
                [
                    array[is_leaf]
                    for array in (tree, lower, upper, ratio, self.value[node])
                ]
            )
            parent = node[~is_leaf]
            lower, upper, ratio = (
                array[~is_leaf].repeat(2, axis=0) for array in (lower, upper, ratio)
            )
            left, right = (
                (2 * np.arange(len(parent)) + side, self.feature[parent])
                for side in (0, 1)
            )
            upper[left] = np.minimum(upper[left], self.threshold[parent])
            lower[right] = np.maximum(lower[right], self.threshold[parent])
            for side, indices in enumerate((left, right)):
                ratio[indices] *= (
                    self.cover[self.children[parent, side]] / self.cover[parent]
                )
        arrays = [
            np.concatenate(chunks) for chunks in zip(*leaves_by_level, strict=True)
        ]
        tree_order = np.argsort(arrays[0], kind="stable")
        return Leaves(*(array[tree_order] for array in arrays), self.divisor)

    def broadcast(self) -> Broadcast:
        """Broadcast the fields as a dictionary, since this class may not be installed on executors."""
        if len(self.value) > MAX_BROADCAST_NODES:
            raise SizeLimitError(
                f"A model of {len(self.value)} nodes is too large to broadcast"
            )
        arrays = {field.name: getattr(self, field.name) for field in fields(self)}
        return SparkSession.active().sparkContext.broadcast(arrays)

    def function(
        self, return_type: str, batch_fn: Callable[..., pa.Array]
    ) -> Callable[[Column], Column]:
        """Return a UDF that calls ``batch_fn(trees, matrix)`` on each batch of a null-free array column."""
        return make_model_udf(self, return_type, batch_fn)


def make_model_udf(
    model: TreeEnsemble | Routes, return_type: str, batch_fn: Callable[..., pa.Array]
) -> Callable[[Column], Column]:
    """Broadcast the model and return a UDF that calls ``batch_fn(model, matrix)`` on each batch of an array column."""
    model_cls = type(model)
    broadcast_model = model.broadcast()

    def apply_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = model_cls(**broadcast_model.value)
        for batch in batches:
            yield batch_fn(trees, as_matrix(batch))

    return arrow_udf(apply_trees, return_type)
