"""Bloom prefilter for joins against a small set of ids, to avoid shuffling non-matching texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitmap_construct_agg, broadcast, expr

_BITS_PER_ID = 32
# The bitmap size is fixed by Spark; the bitmap limit caps the broadcast at 32 MB.
_BITS_PER_BITMAP, _MAX_BITMAPS = 1 << 15, 1 << 13


def split_by_bloom_filter(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose doc_id may be in `ids` and rows whose doc_id definitely isn't.

    `ids` is read twice to build a Bloom filter of bounded size. The false positive rate is about
    1 in 30, and increases beyond eight million ids.
    """
    n_bitmaps = min(ids.count() * _BITS_PER_ID // _BITS_PER_BITMAP + 1, _MAX_BITMAPS)
    hash_expr = "xxhash64(bigint(doc_id))"
    position_exprs = [
        f"pmod({hash_expr} >> 32, {n_bitmaps}) part",
        f"pmod({hash_expr}, {_BITS_PER_BITMAP}) bit",
    ]
    bitmaps = (
        ids.selectExpr(position_exprs)
        .groupBy("part")
        .agg(bitmap_construct_agg("bit").alias("bits"))
    )
    byte_expr = "int(conv(hex(substr(bits, int(bit div 8) + 1, 1)), 16, 10))"
    is_set = expr(f"ifnull(getbit({byte_expr}, int(bit % 8)) = 1, false)")
    joined = df.selectExpr("struct(*) AS row", *position_exprs).join(
        broadcast(bitmaps), "part", "left"
    )
    return joined.where(is_set).select("row.*"), joined.where(~is_set).select("row.*")
