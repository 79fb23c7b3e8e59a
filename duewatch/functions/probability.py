"""Probability transforms and deterministic pseudo-random values."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, log, shiftrightunsigned, xxhash64

from duewatch.functions.values import clip

PROBABILITY_MARGIN = 1e-6
_MANTISSA_BITS = 53


def clip_probability(probability: Column | str) -> Column:
    """Clip a probability away from 0 and 1 so that its log-odds are finite."""
    return clip(probability, PROBABILITY_MARGIN, 1 - PROBABILITY_MARGIN)


def logit(probability: Column | str) -> Column:
    """Return the log-odds of the clipped probability."""
    clipped = clip_probability(probability)
    return log(clipped / (1 - clipped))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a seeded 64-bit hash of the keys. Unlike ``rand``, it is stable across retries and file layouts."""
    return xxhash64(lit(seed), *keys)


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic uniform value in [0, 1) for each key."""
    return shiftrightunsigned(seeded_hash(seed, *keys), 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )
