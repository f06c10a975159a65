"""Bloom prefilter that reduces the shuffle of a join whose other side cannot be broadcast."""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.operators.bitmaps import PAGE_BYTES, PAGE_WORDS, BitmapPosition
from shoptrail.operators.checkpoints import materialize

# Each key sets this many bits within one 64-bit word, for a false positive rate of about 0.5%.
BITS_SET_PER_KEY = 5
KEYS_PER_WORD = 4

# Each shard rescans the input, so more shards than this would cost as much as the shuffle.
MAX_SHARES = 4

# At this multiple of its intended capacity, a filter has a false positive rate of about 50%.
MAX_OVERLOAD = 6


def probably_among(df: DataFrame, members: DataFrame, key_hash: Column) -> DataFrame:
    """Return all rows whose 64-bit ``key_hash`` occurs in ``members``, plus any false positives.

    A Bloom filter of the members is broadcast. If it would exceed its size limit, the hashes are
    split into a few shards that are filtered sequentially. Beyond that, the false positive rate
    grows until ``df`` is returned unfiltered. ``members`` is read more than once.
    """
    keys_per_page = PAGE_WORDS * KEYS_PER_WORD
    required_pages = max(1, ceil(members.count() / keys_per_page))
    num_pages = min(
        required_pages,
        max(1, settings.FILTER_BYTES.value(df.sparkSession) // PAGE_BYTES),
    )
    num_shards = min(ceil(required_pages / num_pages), MAX_SHARES)
    if required_pages > MAX_OVERLOAD * num_shards * num_pages:
        return df
    if num_shards == 1:
        return _apply_bloom_filter(df, members, key_hash, num_pages)
    shard_conditions = [
        F.pmod(F.hash(key_hash), F.lit(num_shards)) == shard
        for shard in range(num_shards)
    ]
    shards = (
        _apply_bloom_filter(df.filter(cond), members.filter(cond), key_hash, num_pages)
        for cond in shard_conditions
    )
    return reduce(DataFrame.union, map(materialize, shards))


def _apply_bloom_filter(
    df: DataFrame, members: DataFrame, key_hash: Column, num_pages: int
) -> DataFrame:
    masks = [
        f"shiftleft(1L, int(shiftright(_digest, {6 * n}) & 63))"
        for n in range(BITS_SET_PER_KEY)
    ]
    position = BitmapPosition(
        page=F.pmod(F.xxhash64("_digest"), F.lit(num_pages)),
        word=F.pmod(F.shiftright("_digest", 32), F.lit(PAGE_WORDS)).cast("int"),
        mask=F.expr(" | ".join(masks)),
    )
    bitmap = position.bitmap(members.select(key_hash.alias("_digest")))
    return position.select(df.withColumn("_digest", key_hash), bitmap).drop("_digest")
