"""Content fingerprints."""

from collections.abc import Sequence


def fingerprint(columns: Sequence[str]) -> str:
    """Build an aggregate that hashes the multiset of a group's rows to 32 hex digits.

    Two 64-bit hashes per row are summed, so the result is order-independent, sensitive to duplicates and supports
    partial aggregation. Each value is hashed with a null flag because `xxhash64` skips nulls. The fingerprint
    detects accidental changes but is not cryptographically secure.
    """
    hash_inputs = ", ".join(f"isnull({column}), {column}" for column in columns)
    sums = ", ".join(
        f"sum(CAST(xxhash64({salt}, {hash_inputs}) AS DECIMAL(28, 0)))"
        for salt in (1, 2)
    )
    return f"md5(concat_ws(':', count(*), {sums}))"
