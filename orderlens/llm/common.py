"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of anything but ASCII white space (space, tab, line feed, vertical tab, form feed, return).
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds`` (0 for a null id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated a single time for each row.

    The optimizer may copy an expression to every place that names it. Inside a lambda function
    that would repeat it for every element, so it is bound to a lambda variable here.
    """
    return F.transform(F.array(value), use)[0]


def hashed_sample(df: DataFrame, key: Column, rows: int, total: int | Column) -> DataFrame:
    """About ``rows`` of the ``total`` rows of ``df``, chosen by a hash of ``key``.

    ``total`` may be a column, such as the number of rows in each row's own group. The choice is
    the same in every run and needs no shuffle. All rows are kept if there are fewer; the number
    exceeds ``rows`` by chance only, by a few times its square root.
    """
    buckets = 1 << 30
    total = total if isinstance(total, Column) else F.lit(max(total, 1))
    share = F.ceil(F.lit(buckets * rows) / total)
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(buckets)) < share)
