"""Contiguous row storage for large tree nodes, allowing sequential reads and fewer row scans per histogram.

Each row is a *record* of 64-bit words. The first word holds the row's packed counts, and its bins are stored in the
unused bytes of that word and in the following words.
"""

import math
from functools import cached_property

import numpy as np

from duewatch.functions.matrices import iter_chunk_slices, gather
from duewatch.models.preprocessing import MAX_BINS

_SHARED_LEVELS = 4


class BinnedRecords:
    """A features-by-rows ``bins`` matrix packed into records. Counts may only use the bits in ``count_mask``."""

    def __init__(self, bins: np.ndarray, count_mask: int):
        free_bytes = np.flatnonzero(
            np.array([count_mask], np.int64).view(np.uint8) == 0
        )
        self.count_mask = count_mask
        self.places = [*free_bytes.tolist(), *range(8, 8 + len(bins))][: len(bins)]
        self.words = math.ceil((self.places[-1] + 1) / 8)
        record_bytes = np.zeros((bins.shape[1], 8 * self.words), np.uint8)
        for chunk in iter_chunk_slices(len(record_bytes)):
            record_bytes[chunk, self.places] = bins[:, chunk].T
        self.uncounted = record_bytes.view(f"V{8 * self.words}").ravel()

    def root(self, rows: np.ndarray, counts: np.ndarray) -> "NodeRows":
        """Build a root node from the given row indices and their packed counts."""
        records = gather(self.uncounted, rows)
        records.view(np.int64)[:: self.words] |= counts
        return NodeRows(self, records, {})


class NodeRows:
    """A contiguous slice of the root's records. Splitting only reorders it, so successive trees can reuse a root.

    ``known`` caches histograms by feature, and the caches of both children by ``(feature, cut)``. Trees with the
    same initial splits therefore compute those nodes' histograms only once.
    """

    def __init__(
        self,
        layout: BinnedRecords,
        records: np.ndarray,
        cache: dict,
        parent: "NodeRows | None" = None,
    ):
        self.layout = layout
        self.records = records
        self.known = cache
        self.parent = parent
        self.size = len(records)
        self.depth = parent.depth + 1 if parent else 0
        self.smaller_sibling: NodeRows | None = None

    @classmethod
    def joined(cls, nodes: list["NodeRows"]) -> "NodeRows":
        """Concatenate copies of the given nodes' rows into a new node."""
        return cls(
            nodes[0].layout, np.concatenate([node.records for node in nodes]), {}
        )

    @cached_property
    def _cells(self) -> np.ndarray:
        return self.records.view(np.uint8).reshape(self.size, 8 * self.layout.words)

    def column(self, feature: int) -> np.ndarray:
        return self._cells[:, self.layout.places[feature]]

    def counts(self, chunk: slice = slice(None)) -> np.ndarray:
        return (
            self.records[chunk].view(np.int64)[:: self.layout.words]
            & self.layout.count_mask
        )

    def split(self, feature: int, cut: int, left_size: int) -> list["NodeRows"]:
        """Partition the rows in place and return the left and right children. Only misplaced rows are swapped."""
        goes_right = self.column(feature).copy() > cut
        left = self.records[:left_size]
        right = self.records[left_size:]
        (to_right,), (to_left,) = (
            goes_right[:left_size].nonzero(),
            (~goes_right[left_size:]).nonzero(),
        )
        left[to_right], right[to_left] = gather(right, to_left), gather(left, to_right)
        caches = (
            self.known.setdefault((feature, cut), ({}, {}))
            if self.depth < _SHARED_LEVELS
            else ({}, {})
        )
        children = [
            NodeRows(self.layout, left, caches[0], self),
            NodeRows(self.layout, right, caches[1], self),
        ]
        smaller, larger = children if len(left) <= len(right) else children[::-1]
        larger.smaller_sibling = smaller
        return children

    def _rows_to_count(self, feature: int) -> int:
        if feature in self.known:
            return 0
        if not self.smaller_sibling:
            return self.size
        return min(
            self.size,
            self.parent._rows_to_count(feature)
            + self.smaller_sibling._rows_to_count(feature),
        )

    def histograms(self, features: list[int]) -> list[np.ndarray]:
        """Return counts by bin, using histogram subtraction (parent minus sibling) when that scans fewer rows."""
        missing = [feature for feature in features if feature not in self.known]
        if derived := [
            feature for feature in missing if self._rows_to_count(feature) < self.size
        ]:
            sums = map(
                np.subtract,
                self.parent.histograms(derived),
                self.smaller_sibling.histograms(derived),
            )
            self.known.update(zip(derived, sums, strict=True))
        if scanned := {
            feature: np.zeros(MAX_BINS, np.int64)
            for feature in missing
            if feature not in derived
        }:
            for chunk in iter_chunk_slices(self.size):
                counts = self.counts(chunk)
                for feature, sums in scanned.items():
                    np.add.at(sums, self.column(feature)[chunk].astype(np.intp), counts)
            self.known.update(scanned)
        return [self.known[feature] for feature in features]
