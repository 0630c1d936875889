"""Deterministic train/test splits and cross-validation folds.

Assignments use a hash of the row key rather than a random number generator, so they are
independent of data layout and stable across task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TRAIN, TEST = "train", "test"


def split_name(
    key: Column | str, train_fraction: float = 0.8, seed: int = SEED
) -> Column:
    """Return 'train' with probability `train_fraction`, otherwise 'test'."""
    return F.when(_uniform_hash(key, "split", seed) < train_fraction, TRAIN).otherwise(
        TEST
    )


def fold_number(key: Column | str, num_folds: int, seed: int = SEED) -> Column:
    """Assign a fold from 0 to `num_folds` - 1, uniformly and independently of the train/test split."""
    return F.floor(_uniform_hash(key, "fold", seed) * num_folds).cast("int")


def _uniform_hash(key: Column | str, salt: str, seed: int) -> Column:
    """Hash `key` to a uniform value in [0, 1), using 53 bits to match double precision."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), F.lit(seed), key), 11) / 2**53
