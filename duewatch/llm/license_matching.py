"""Detect licence text using cosine similarity of sparse TF-IDF vectors.

Every line, sentence and paragraph of a text, and the text as a whole, is compared with the templates. This detects
both headers at any position and full licence files. Terms are unigrams and bigrams, weighted by
``1 + ln(count)`` times ``1 + ln((1 + licences) / (1 + licences that use the term))``.
"""

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from duewatch.errors import InputRefused, SizeLimitError
from duewatch.llm.batches import as_list_array, apply_text_udf
from duewatch.llm.license_texts import PROPRIETARY, SPDX_TAG
from duewatch.llm.terms import Words, bigram_hashes, append_bigrams

MAX_TEMPLATE_BYTES = 16 << 20
_PRODUCTS_PER_BATCH = 1 << 16


def _expand_spdx_tags(texts: pa.Array) -> pa.Array:
    """Expand each SPDX expression into one tagged line per licence, dropping exceptions and version ranges."""

    def expand_tag(tag: re.Match) -> str:
        expression = re.sub(r"(?i)\sWITH\s+\S+|-only\b|-or-later\b", "", tag[1])
        return "".join(
            f"\n{SPDX_TAG} {operand}"
            for operand in re.split(r"(?i)\s(?:OR|AND)\s", expression)
        )

    if not pc.any(pc.match_substring_regex(texts, SPDX_TAG)).as_py():
        return texts
    return pa.array(
        [re.sub(f"{SPDX_TAG}(.*)", expand_tag, text) for text in texts.to_pylist()],
        texts.type,
    )


def _passage_indices(words: Words) -> Iterator[np.ndarray]:
    """Yield each word's passage index at four granularities: text, paragraph, sentence and line.

    Any line without a word ends a paragraph, since blank lines in a comment still start with a comment marker.
    """

    def mark_starts_after(offsets: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(words.starts) + 1, bool)
        is_start[np.searchsorted(words.starts, offsets)] = True
        return is_start[:-1]

    data = words.data
    non_space = words.data > ord(" ")
    newlines = np.flatnonzero(data == ord("\n"))
    terminators = np.flatnonzero(
        ((data == ord(".")) | (data == ord("!")) | (data == ord("?")))[:-1]
        & ~non_space[1:]
    )
    new_text = np.diff(words.owners, prepend=-1) != 0
    new_para = new_text | (
        np.diff(np.searchsorted(newlines, words.starts), prepend=0) > 1
    )
    for mask in (
        new_text,
        new_para,
        new_para | mark_starts_after(terminators),
        new_text | mark_starts_after(newlines),
    ):
        yield np.cumsum(mask) - 1


class LicenseMatcher:
    """Inverted index that matches each passage to its most similar template, if the cosine reaches ``min_cosine``."""

    def __init__(
        self, templates: Mapping[str, Sequence[str]], min_cosine: float = 0.75
    ):
        entries = [
            (name, text) for name in sorted(templates) for text in templates[name]
        ]
        texts = pa.array([text for _, text in entries], pa.string())
        if texts.nbytes > MAX_TEMPLATE_BYTES:
            raise SizeLimitError(
                f"Templates go to every task, and so may have at most {MAX_TEMPLATE_BYTES} bytes"
            )
        words = Words(texts)
        if not len(words.owners) or not 0 < min_cosine <= 1:
            raise InputRefused(
                "Matching needs a template with words, and a least cosine above 0 and at most 1"
            )
        self.names = np.array([name for name, _ in entries])
        self.min_cosine = min_cosine

        terms, text_indices = append_bigrams(
            words.hashes(), bigram_hashes(words.hashes()), words.owners
        )
        doc_freq = pd.Series(self.names[text_indices]).groupby(terms).nunique()
        self._vocabulary = doc_freq.index
        # The last entry is the IDF for out-of-vocabulary terms.
        self._idf = 1 + np.log(
            (1 + len(templates)) / (1 + np.append(doc_freq.to_numpy(), 0))
        )

        template_ids, term_ids, weights = self._weights(
            *self._codes(words), words.owners
        )
        term_order = np.argsort(term_ids, kind="stable")
        self._postings = np.searchsorted(
            term_ids[term_order], np.arange(len(self._vocabulary) + 1)
        )
        self._posted_templates = template_ids[term_order]
        self._posted_weights = (
            weights / np.sqrt(np.bincount(template_ids, weights**2))[template_ids]
        )[term_order]

    def _codes(self, words: Words) -> list[np.ndarray]:
        """Encode unigrams and bigrams as vocabulary indices, giving unknown terms distinct ids past the vocabulary."""
        hashes = words.hashes()
        local_ids, terms = pd.factorize(np.concatenate([hashes, bigram_hashes(hashes)]))
        vocab_ids = self._vocabulary.get_indexer(terms)
        term_ids = np.where(
            vocab_ids >= 0, vocab_ids, len(self._vocabulary) + np.arange(len(terms))
        )
        return np.split(term_ids[local_ids], [len(hashes)])

    def _weights(
        self, unigrams: np.ndarray, bigrams: np.ndarray, passage_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sparse TF-IDF vectors as passage ids, term ids and weights, with one entry per distinct term."""
        term_ids, term_passage_ids = append_bigrams(unigrams, bigrams, passage_ids)
        packed_keys, counts = np.unique(
            (term_passage_ids << 32) | term_ids, return_counts=True
        )
        term_ids = np.minimum(packed_keys & 0xFFFFFFFF, len(self._vocabulary))
        return packed_keys >> 32, term_ids, (1 + np.log(counts)) * self._idf[term_ids]

    def _products(
        self, rows: np.ndarray, term_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the rows-by-templates matrix of sparse dot products using the posting lists."""
        starts = self._postings[term_ids]
        sizes = self._postings[term_ids + 1] - self._postings[term_ids]
        postings = np.arange(sizes.sum()) + np.repeat(
            starts - np.cumsum(sizes) + sizes, sizes
        )
        flat_indices = (
            np.repeat(rows * len(self.names), sizes) + self._posted_templates[postings]
        )
        products = np.repeat(weights, sizes) * self._posted_weights[postings]
        return np.bincount(
            flat_indices, products, (rows[-1] + 1) * len(self.names)
        ).reshape(-1, len(self.names))

    def _best_templates(
        self, passage_ids: np.ndarray, term_ids: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple]:
        """Yield matching passages with their best templates and cosine similarities, in batches of bounded cost."""
        in_vocab = term_ids < len(self._vocabulary)
        norms = np.sqrt(np.bincount(passage_ids, weights**2))
        # The in-vocabulary fraction of a vector's norm is an upper bound on its cosine, which prunes nearly all prose.
        is_candidate = (
            np.sqrt(np.bincount(passage_ids, weights**2 * in_vocab))
            >= self.min_cosine * norms
        )
        entries = np.flatnonzero(in_vocab & is_candidate[passage_ids])
        costs = np.bincount(
            passage_ids[entries], np.diff(self._postings)[term_ids[entries]], len(norms)
        )
        batch_ids = (
            np.cumsum(costs + len(self.names) * is_candidate) // _PRODUCTS_PER_BATCH
        )[passage_ids[entries]]
        for batch in np.split(entries, np.flatnonzero(np.diff(batch_ids, prepend=-1)))[
            1:
        ]:
            passages, rows = np.unique(passage_ids[batch], return_inverse=True)
            cosines = (
                self._products(rows, term_ids[batch], weights[batch])
                / norms[passages, None]
            ).round(12)
            is_match = cosines.max(axis=1) >= self.min_cosine
            yield passages[is_match], cosines[is_match].argmax(axis=1), cosines[
                is_match
            ].max(axis=1)

    def _matching_passages(self, words: Words) -> Iterator[tuple[int, str, float]]:
        """Yield the first word index, licence and cosine of each match that outscores its enclosing passages."""
        term_ids = self._codes(words)
        best_cosines = np.zeros(len(words.owners))
        for passage_ids in _passage_indices(words):
            for passages, templates, cosines in self._best_templates(
                *self._weights(*term_ids, passage_ids)
            ):
                starts, ends = (
                    np.searchsorted(passage_ids, passages, side)
                    for side in ("left", "right")
                )
                for start, end, name, cosine in zip(
                    starts, ends, self.names[templates], cosines, strict=True
                ):
                    if cosine > best_cosines[start:end].min():
                        best_cosines[start:end] = best_cosines[start:end].clip(
                            min=cosine
                        )
                        yield start, name, cosine

    def _match(self, texts: pa.Array) -> pa.ListArray:
        words = Words(_expand_spdx_tags(texts))

        def sort_key(match: tuple[int, str, float]) -> tuple:
            start, name, cosine = match
            return words.owners[start], name == PROPRIETARY, start, -cosine

        best_cosines: dict[tuple[int, str], float] = {}
        for start, name, cosine in sorted(self._matching_passages(words), key=sort_key):
            key = words.owners[start], name
            best_cosines[key] = max(cosine, best_cosines.get(key, 0))
        match_type = pa.struct({"license": pa.string(), "cosine": pa.float64()})
        matches = pa.array(
            [(name, cosine) for (_, name), cosine in best_cosines.items()], match_type
        )
        return as_list_array(
            matches, np.array([text_idx for text_idx, _ in best_cosines]), len(texts)
        )

    def matches(self, text: Column | str) -> Column:
        """Return each detected ``license`` with its best ``cosine``, or an empty array for null or empty text.

        Matches are ordered by position, since a work declares its own licence before those of bundled code. The
        exception is "All rights reserved", which often precedes a licence grant and is sorted last.
        """
        return apply_text_udf(
            self._match, text, "array<struct<license: string, cosine: double>>"
        )
