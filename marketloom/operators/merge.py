"""Key-based deduplication, upserts and change detection."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when


def dedupe_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    keep: Literal["first", "last"] = "last",
) -> DataFrame:
    """Deduplicate by key, keeping the first or last row by ``order_by`` (nulls sort first).

    The remaining columns break ties, so the result is deterministic. Using an aggregation instead of
    a window reduces a hot key to one row per task before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*key, *order_by)]
    agg_func = {"first": F.min, "last": F.max}[keep]
    deduped_df = df.groupBy(*key).agg(
        agg_func(struct(*order_by, *other_columns)).alias("kept")
    )
    return deduped_df.select(*key, "kept.*").select(*df.columns)


def _values(alias: str, columns: Sequence[str]) -> Column:
    return struct(*[f"{alias}.{name}" for name in columns])


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows from ``left`` with no matching key in ``right``, treating nulls as equal."""
    join_conditions = [
        col(f"these.{name}").eqNullSafe(col(f"others.{name}")) for name in key
    ]
    return left.alias("these").join(right.alias("others"), join_conditions, "left_anti")


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    newest_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert incoming rows by key, replacing each matched row in full unless it is newer by ``newest_by``.

    Each input is read once. Keys must be unique and non-null in both.
    """
    values = struct(*[name for name in existing.columns if name not in key])
    old = existing.select(*key, values.alias("old"))
    new = incoming.select(*key, values.alias("new"))
    is_stale = (
        _values("new", newest_by) < _values("old", newest_by)
        if newest_by
        else lit(False)
    )
    row = when(isnull("new") | is_stale, col("old")).otherwise(col("new"))
    return (
        old.join(new, list(key), "full")
        .withColumn("row", row)
        .select(*key, "row.*")
        .select(*existing.columns)
    )


def filter_changed_rows(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    compare_columns: Sequence[str],
    newest_by: Sequence[str] = (),
) -> DataFrame:
    """Return new or changed incoming rows, excluding any that are older than the existing row by ``newest_by``."""
    is_redundant = _values("new", compare_columns) == _values("old", compare_columns)
    if newest_by:
        is_redundant |= _values("new", newest_by) < _values("old", newest_by)
    # An anti-join can't broadcast its left side, so prefilter with a semi-join, which can broadcast the incoming keys.
    matched_df = existing.join(incoming.select(*key), list(key), "left_semi")
    join_conditions = [col(f"new.{name}") == col(f"old.{name}") for name in key]
    return incoming.alias("new").join(
        matched_df.alias("old"), [*join_conditions, is_redundant], "left_anti"
    )
