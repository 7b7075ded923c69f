"""Delimited-text rendering and resumable feed files."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.session import stage
from feedforge.spec import Dialect


def _java_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def render_cell(cell: Column, dialect: Dialect) -> Column:
    """One cell: listed characters removed; a non-empty cell is enclosed, with every enclosure or
    escape character inside it preceded by the escape; an empty cell stays bare."""
    c = F.coalesce(cell.cast("string"), F.lit(""))
    for ch in dialect.replace:
        c = F.replace(c, F.lit(ch), F.lit(""))
    specials = "".join(sorted(set(dialect.enclosure + dialect.escape)))
    if specials:
        c = F.regexp_replace(c, "([" + re.escape(specials) + "])", _java_replacement(dialect.escape) + "$1")
    return F.when(c == "", F.lit("")).otherwise(F.concat(F.lit(dialect.enclosure), c, F.lit(dialect.enclosure)))


def render_line(cells: list[Column], dialect: Dialect) -> Column:
    """A whole line (without the line feed) from its cells."""
    return F.concat_ws(dialect.delimiter, *[render_cell(c, dialect) for c in cells])


def header_line(columns: list[str], dialect: Dialect = Dialect()) -> str:
    """The names of a file's columns as its first line."""
    quoted = lambda name: dialect.enclosure + name.replace(dialect.enclosure, dialect.escape + dialect.enclosure) + dialect.enclosure
    return dialect.delimiter.join(quoted(c) if c else "" for c in columns)


def numbered_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Number the rendered rows (keys, order, text) of each file from 2 on, since a header comes first.

    Rows are dealt out in ranges of the file order, so a large file spans several tasks. Each task
    numbers its own rows; a small table of the rows in each range gives the number to start from.
    """
    ranged = rows.select(*keys, *order, "text").repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id())
    ranged = stage(ranged, "feed-lines")
    counts = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_range").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    number = F.col("_before") + F.row_number().over(inside) + 1
    return ranged.join(offsets, [*keys, "_range"]).select(*keys, number.cast("bigint").alias("line_no"), "text")


def numbered_lines(feed: DataFrame, columns: list[str], order: list[str], dialect: Dialect = Dialect(), keys: tuple = ("shop_id",)) -> DataFrame:
    """Per file (``keys``): line 1 is the header, then one line per feed row in ``order``."""
    return with_header(feed.select(*keys, *order, render_line([F.col(c) for c in columns], dialect).alias("text")), header_line(columns, dialect), order, keys)


def with_header(rows: DataFrame, header: str, order: list[str], keys: tuple) -> DataFrame:
    """Number rendered rows (keys, order, text) behind a header line."""
    lines = numbered_rows(rows, list(keys), order)
    first = lines.where("line_no = 2").select(*keys, F.lit(1).cast("bigint").alias("line_no"), F.lit(header).alias("text"))
    return first.unionByName(lines)


def render_row(cells: Column, delimiter: Column, enclosure: Column, escape: Column, removed: Column) -> Column:
    """A whole line from an array of cells, in a dialect that may differ from row to row; the rules are those of ``render_cell``."""
    def cell(c: Column) -> Column:
        c = F.call_function("translate", c, removed, F.lit(""))
        c = F.when(escape == enclosure, c).otherwise(F.replace(c, escape, F.concat(escape, escape)))
        c = F.replace(c, enclosure, F.concat(escape, enclosure))
        return F.when(c == "", F.lit("")).otherwise(F.concat(enclosure, c, enclosure))

    return F.call_function("array_join", F.transform(cells, cell), delimiter)


def _marker(spark, out_dir: str, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(out_dir, name)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def group_of(keys: tuple, groups: int) -> Column:
    """The group of files that a key is written with."""
    return F.pmod(F.xxhash64(*keys), F.lit(groups))


def pending_groups(spark, out_dir: str, run_id: str, groups: int) -> list[int]:
    """The groups of files that this delivery has not finished yet."""
    markers = [_marker(spark, out_dir, f"_done/{run_id}/{group}-of-{groups}") for group in range(groups)]
    return [group for group, (marker, fs) in enumerate(markers) if not fs.exists(marker)]


def write_lines(lines: DataFrame, out_dir: str, run_id: str, keys: tuple = ("shop_id",), compressed: bool = False,
                groups: int = 16) -> int:
    """Write one text file per key (``<out_dir>/shop_id=<n>/part-*``), lines in ``line_no`` order.

    ``run_id`` names the delivery, for example the day of the export. Keys are written in ``groups`` by hash, and
    each finished group leaves a marker for this ``run_id``. After a stop, the same call goes on with the
    groups that are missing; a new ``run_id`` writes all files anew. Files of earlier deliveries whose keys have no lines any more stay
    where they are, so ``delivered_files`` names those that belong to a delivery. Returns the number of groups written by this call.
    """
    spark, written = lines.sparkSession, 0
    for group in pending_groups(spark, out_dir, run_id, groups):
        marker, fs = _marker(spark, out_dir, f"_done/{run_id}/{group}-of-{groups}")
        own = lines.where(group_of(keys, groups) == group)
        (own.repartition(*keys).sortWithinPartitions(*keys, "line_no").select(*keys, "text")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys)
         .option("compression", "gzip" if compressed else "none").text(out_dir))
        own.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines")).coalesce(1).write.mode("overwrite").parquet(_manifest(out_dir, run_id, group))
        fs.create(marker, True).close()
        written += 1
    return written


def _manifest(out_dir: str, run_id: str, group: int | str) -> str:
    return f"{out_dir}/_delivered/{run_id}/group={group}"


def delivered_files(spark, out_dir: str, run_id: str) -> DataFrame:
    """The keys of the files that a delivery wrote, and their number of lines."""
    return spark.read.parquet(_manifest(out_dir, run_id, "*"))
