"""Dwelling counts for permits that state none, taken from similar permits of the same file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions.cells import blank_cell
from brickyard.functions.fields import unit_count, unit_group_of
from brickyard.operators.versions import table_model

VERSION = "v0.0.3"

#: Positions of one file and description that are searched by one task.
BLOCK_ROWS = 1_000_000


@table_model("permit_dwellings", VERSION, ["permit_dwellings", "donor_line"])
def imputed_dwellings(permits: DataFrame, keys: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The known unit count of each record, or that of a donor with the same short description in the same file.

    The donor is the nearest earlier record with a known count, or failing that the nearest later one.  Without
    a donor the count is null.  ``donor_line`` is the donor's position.

    A description may hold a large share of a file, so its records are searched in blocks of positions.  The first and last known counts
    of each block stand in for it in the others.
    """
    file, line = keys
    count = unit_count("PMT_UNITS")
    known = (unit_group_of(count) != "unknown") & (count < float("inf"))
    donor = F.when(known, F.struct(F.col(line).alias("line"), count.alias("count")))
    rows = permits.select(file, line, blank_cell("EXTRACTED_DESCRIPTION").alias("kind"),
                          F.floor(F.col(line) / block_rows).alias("block"), donor.alias("known"))

    alike = Window.partitionBy(file, "kind")
    blocks = rows.where("known is not null").groupBy(file, "kind", "block").agg(F.min("known").alias("first"), F.max("known").alias("last"))
    edges = rows.select(file, "kind", "block").distinct().join(blocks, [file, "kind", "block"], "left")
    before = alike.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    after = alike.orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    edges = edges.select(file, "kind", "block", F.last("last", ignorenulls=True).over(before).alias("before"),
                         F.first("first", ignorenulls=True).over(after).alias("after"))

    inside = Window.partitionBy(file, "kind", "block").orderBy(line)
    earlier = F.last("known", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    later = F.first("known", ignorenulls=True).over(inside.rowsBetween(1, Window.unboundedFollowing))
    found = rows.join(edges, [file, "kind", "block"]).withColumn("donor", F.coalesce(earlier, "before", later, "after"))
    return found.select(file, line, F.coalesce("known.count", "donor.count").alias("permit_dwellings"),
                        F.when(F.col("known").isNull(), F.col("donor.line")).alias("donor_line"))
