"""Brute-force reference implementations of the corpus operators."""

from collections import Counter, defaultdict

import xxhash

from tests.llm.made_up import ascii_lower, words_of


def maximal_repeats(symbols: list, shortest: int) -> dict[tuple, list[int]]:
    occurrences = defaultdict(list)
    for start in range(len(symbols)):
        for end in range(start + shortest, len(symbols) + 1):
            occurrences[tuple(symbols[start:end])].append(start)
    padded = [*symbols, "end", "start"]
    return {
        repeat: starts
        for repeat, starts in occurrences.items()
        if len({padded[start - 1] for start in starts})
        > 1
        < len({padded[start + len(repeat)] for start in starts})
    }


def words_in_repeated_windows(words: list[str], width: int = 5) -> set[int]:
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(width)
    }


def remove_shared_lines(rows: list[tuple], min_documents: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add(doc_id)
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or len(docs_by_line[normalize(line)]) < min_documents
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(results, key=repr)


def fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def smallest_reachable(nodes, edges) -> dict:
    neighbours, labels = defaultdict(list), {}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def pairs_within_hamming_distance(codes: dict, distance: int) -> list[tuple]:
    """Return the pairs of keys whose 64-bit codes differ in at most ``distance`` bits."""
    return [
        (a, b)
        for a in codes
        for b in codes
        if a > b and ((codes[a] ^ codes[b]) % 2**64).bit_count() <= distance
    ]


def capped_mixture_targets(
    sizes: dict, weights: dict, budget: float = 1.0, max_copies: int = 3
) -> dict:
    fixed_targets = {name: 0.0 for name in sizes if not weights[name]}
    while True:
        uncapped = [name for name in sizes if name not in fixed_targets]
        remaining = budget * sum(sizes.values()) - sum(fixed_targets.values())
        targets = {
            name: remaining * weights[name] / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        capped = {
            name: max_copies * sizes[name]
            for name in uncapped
            if targets[name] > max_copies * sizes[name]
        }
        if not capped:
            return fixed_targets | targets
        fixed_targets |= capped
