"""Telling apart the rows of a group that is too large for one task. Built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from searoom.primitives.joins import sized_lookup_join
from searoom.primitives.ranks import with_row_number
from searoom.sources.scratch import materialize, materialize_with_count, release


def with_skew_salt(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], most: int
) -> DataFrame:
    """Add `crowd_place`, by which a group of more than `most` rows can be dealt over many tasks.

    In such a group every row has a place of its own, exact copies too, and the places ascend with
    `order` without gaps. The other rows have place 0 and are not shuffled. The input is read up to
    three times.
    """
    keyed = rows.withColumns(
        {"crowd": struct(*group), "crowd_place": lit(0).cast("long")}
    )
    sizes = rows.groupBy(*group).count().filter(col("count") > most)
    crowds, n_crowds = materialize_with_count(
        sizes.select(struct(*group).alias("crowd"))
    )
    if not n_crowds:
        return keyed.drop("crowd")
    calm, busy = (
        sized_lookup_join(keyed, crowds, n_crowds, ["crowd"], how)
        for how in ("anti", "semi")
    )
    # The serial number is stored, so a repeated task sees the same.
    serialised = materialize(busy.withColumn("serial", monotonically_increasing_id()))
    placed = with_row_number(serialised, [*group, *order, "serial"], "crowd_place")
    release(serialised)
    return calm.unionByName(placed.drop("serial")).drop("crowd")
