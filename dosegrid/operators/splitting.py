"""Deterministic, exact-size random train/test splits that do not depend on row order or partitioning."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from dosegrid.functions.sql import aggregate, with_columns, literal, project, quote
from dosegrid.plans.scratch import checkpoint

TRAIN = "train"
TEST = "test"

_DIGEST_DIGITS = 32
_LAST_DIGEST = 16**_DIGEST_DIGITS - 1
_MAX_PREFIXES = 65_536


def split_rows(
    frame: DataFrame,
    key: str,
    test_share: float = 0.2,
    seed: int = 42,
    key_repeats: bool = False,
) -> DataFrame:
    """Add a `split` column: `test` for a `test_share` fraction of the rows, rounded up, and `train` for the rest.

    Test rows are those with the smallest MD5 digests of the seed and the row's unique `key`. Once
    the cutoff digest is known, the split is a simple comparison with no sort or shuffle.
    With `key_repeats`, the fraction applies to distinct keys and all rows of a key go to the same split.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share lies between 0 and 1, not at {test_share}")
    digest = _digest_expr(key, seed)
    keys_df = checkpoint(project(frame, key).distinct()) if key_repeats else frame
    n_rows = keys_df.count()
    n_test = math.ceil(n_rows * Fraction(str(test_share)))
    cutoff = (
        _find_cutoff_digest(project(keys_df, digest=digest), n_test, n_rows)
        if n_test
        else ""
    )
    return with_columns(frame, split=f"IF({digest} <= '{cutoff}', '{TEST}', '{TRAIN}')")


def assign_folds(frame: DataFrame, key: str, folds: int, seed: int = 42) -> DataFrame:
    """Add a zero-based `fold` column by hashing `key`, so all rows of a key are held out together."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return with_columns(
        frame,
        fold=f"int(bigint(conv(left({_digest_expr(key, seed)}, 8), 16, 10)) % {int(folds)})",
    )


def training_rows(frame: DataFrame) -> DataFrame:
    """Return the training rows of a split DataFrame, for fitting models and statistics."""
    return frame.filter(f"split = '{TRAIN}'").drop("split")


def get_test_rows(frame: DataFrame) -> DataFrame:
    """Return the test rows of a split DataFrame."""
    return frame.filter(f"split = '{TEST}'").drop("split")


def _digest_expr(key: str, seed: int) -> str:
    return f"md5(concat({literal(f'{seed}:')}, string({quote(key)})))"


def _find_cutoff_digest(digests_df: DataFrame, rank: int, n_rows: int) -> str:
    """Find a hex cutoff such that exactly `rank` digests are less than or equal to it.

    Digests are uniformly distributed, so the search starts within six standard errors of the expected
    cutoff. Each scan counts rows per prefix within the range, using at most `_MAX_PREFIXES` buckets,
    and moves the range to the bucket containing the target rank. One scan is almost always enough.
    """
    expected = _LAST_DIGEST * rank // n_rows
    margin = 3 * _LAST_DIGEST // math.isqrt(n_rows)
    low = max(0, expected - margin)
    high = min(_LAST_DIGEST, expected + margin)
    while True:
        cumulative_count = 0
        for first, last, count in _count_ranges(digests_df, low, high):
            cumulative_count += count
            if cumulative_count == rank:
                return _format_digest(last)
            if cumulative_count > rank:
                low, high = first, last
                break
        if cumulative_count < rank or low == high:
            raise ValueError("the key of a split must be unique and never null")


def _count_ranges(
    digests_df: DataFrame, low: int, high: int
) -> list[tuple[int, int, int]]:
    """Return sorted (first digest, last digest, count) tuples for the buckets below, within and above a range."""
    prefix_length = max(
        w
        for w in range(1, _DIGEST_DIGITS + 1)
        if (high - low) // 16 ** (_DIGEST_DIGITS - w) < _MAX_PREFIXES
    )
    prefix_expr = f"""CASE
        WHEN digest < '{_format_digest(low)}' THEN 'below'
        WHEN digest > '{_format_digest(high)}' THEN 'above'
        ELSE left(digest, {prefix_length})
    END"""
    counts = dict(
        aggregate(
            project(digests_df, prefix=prefix_expr), ["prefix"], n="count(*)"
        ).collect()
    )
    if None in counts:
        return []
    ranges = [
        (0, low - 1, counts.pop("below", 0)),
        (high + 1, _LAST_DIGEST, counts.pop("above", 0)),
    ]
    for prefix, count in counts.items():
        first, last = (int(prefix.ljust(_DIGEST_DIGITS, digit), 16) for digit in "0f")
        ranges.append((max(first, low), min(last, high), count))
    return sorted(ranges)


def _format_digest(digest: int) -> str:
    return f"{digest:0{_DIGEST_DIGITS}x}"
