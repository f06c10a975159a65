"""Broadcast bitmaps for filtering wide rows without a shuffle."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import settings

# Number of 64-bit words per page (one row of the broadcast table). All-zero pages are omitted.
PAGE_WORDS = 64
PAGE_BYTES = 8 * PAGE_WORDS


class BitmapPosition(NamedTuple):
    """Expressions that locate a row's bits: a ``mask`` within one word of one page."""

    page: Column
    word: Column
    mask: Column

    def bitmap(self, members: DataFrame) -> DataFrame:
        """Build the bitmap pages, setting the bits of every row in ``members``."""
        dense_words = F.transform(
            F.sequence(F.lit(0), F.lit(PAGE_WORDS - 1)),
            lambda index: F.zeroifnull(F.try_element_at("_words", index)),
        )
        return (
            members.groupBy(self.page.alias("_page"), self.word.alias("_word"))
            .agg(F.bit_or(self.mask).alias("_bits"))
            .groupBy("_page")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias(
                    "_words"
                )
            )
            .withColumn("_words", dense_words)
        )

    def select(
        self, df: DataFrame, bitmap: DataFrame, all_set: bool = True
    ) -> DataFrame:
        """Return rows whose bits are all set in ``bitmap``, or the rest if ``all_set`` is false."""
        is_match = F.get("_words", self.word).bitwiseAND(self.mask) == self.mask
        return (
            df.withColumn("_page", self.page)
            .join(F.broadcast(bitmap), "_page", "left")
            .filter(F.coalesce(is_match, F.lit(False)) == all_set)
            .drop("_page", "_words")
        )


class IdSet:
    """An exact set of the IDs in a long column, using one bit per ID when IDs are dense.

    The bitmap is broadcast if its measured size fits the session's filter size limit. Otherwise
    a semi or anti join is used. ``members`` is read more than once, and null is never a member.
    """

    def __init__(self, members: DataFrame, column: str) -> None:
        self._column = column
        self._ids = members.select(column).dropna()
        self._bits = BitmapPosition(
            page=F.shiftright(column, (64 * PAGE_WORDS - 1).bit_length()),
            word=F.pmod(F.shiftright(column, 6), F.lit(PAGE_WORDS)).cast("int"),
            mask=F.expr(f"shiftleft(1L, int(`{column}` & 63))"),
        )
        num_pages = self._ids.select(self._bits.page).distinct().count()
        self.is_empty = not num_pages
        self.is_small = num_pages * PAGE_BYTES <= settings.FILTER_BYTES.value(
            members.sparkSession
        )

    def inside(self, df: DataFrame) -> DataFrame:
        if self.is_small:
            return self._bits.select(df, self._bits.bitmap(self._ids))
        return df.join(self._ids, self._column, "left_semi").select(df.columns)

    def outside(self, df: DataFrame) -> DataFrame:
        if self.is_small:
            return self._bits.select(df, self._bits.bitmap(self._ids), all_set=False)
        return df.join(self._ids, self._column, "left_anti").select(df.columns)
