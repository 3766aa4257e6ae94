"""Derive table keys and train/test split assignments from accident ids."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, sha1, substring, translate

SPLIT_SEED = 42
TEST_FRACTION = 0.2


def accident_uuid(accident_id: Column) -> Column:
    """Return the lowercase, hyphenated UUIDv5 of the id's UTF-8 bytes in the DNS namespace (RFC 4122)."""
    digest = sha1(concat(lit(uuid.NAMESPACE_DNS.bytes), accident_id.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return concat(
        substring(digest, 1, 8),
        lit("-"),
        substring(digest, 9, 4),
        lit("-5"),
        substring(digest, 14, 3),
        lit("-"),
        variant,
        substring(digest, 18, 3),
        lit("-"),
        substring(digest, 21, 12),
    )


def split_number(accident_id: Column, seed: int = SPLIT_SEED) -> Column:
    """Hash the id to a uniformly distributed 32-bit integer.

    Splitting on the hash keeps all reports of an accident in the same split, regardless of partitioning or row order.
    """
    digest = md5(concat(lit(f"{seed}:"), accident_id))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def in_hash_sample(
    accident_id: Column, fraction: float, seed: int = SPLIT_SEED
) -> Column:
    """Return true for approximately ``fraction`` of all ids. Larger samples are supersets of smaller ones."""
    return split_number(accident_id, seed) < int(fraction * 2**32)


def is_held_out(accident_id: Column) -> Column:
    """Check whether the id is in the 20% test set, which is excluded from training."""
    return in_hash_sample(accident_id, TEST_FRACTION)
