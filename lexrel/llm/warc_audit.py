"""Fixity audit of archive replicas by hash trees over their records.

Each WARC file has a tree. Its leaves are the records; above them, nodes stand for ranges of
offsets, each hashed from what lies in it in order, up to one root for the file. Replicas with
equal roots are equal. Where roots differ, only the branches that differ are followed down, so
one damaged record is found by comparing a few nodes for each level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexrel.llm.storage import saved

# Bytes of a range right above the records, and ranges that a node above those covers.
RANGE_BYTES = 1 << 20
FAN_OUT = 64


def warc_records(pages: DataFrame, pages_per_file: int = 1000, date: str = "2027-01-01T00:00:00Z") -> DataFrame:
    """Pages (page_id, url, html) as WARC resource records: file, offset, record.

    `date` is the time of capture. The record id depends on the page's id and url.

    A file holds the pages of `pages_per_file` neighbouring ids in the order of ids; null urls
    and pages are written as empty. Pages without an id are dealt by their content over files -1,
    -2 and so on, of about `pages_per_file` each.
    """
    loose_files = max(1, -(-pages.filter(F.col("page_id").isNull()).count() // pages_per_file))
    html, url = (F.coalesce(F.col(c), F.lit("")) for c in ("html", "url"))
    own_id = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), url))
    own_id = F.regexp_replace(own_id, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), own_id,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit("\r\n\r\n"),
    )
    records = pages.select(
        F.coalesce(F.floor(F.col("page_id") / pages_per_file), -1 - F.pmod(F.xxhash64("url", "html"), F.lit(loose_files))).alias("file"),
        "page_id",
        F.concat(head, html, F.lit("\r\n\r\n")).alias("record"),
    )
    length = F.octet_length("record").cast("long")
    before = Window.partitionBy("file").orderBy("page_id", F.sha2("record", 256))
    end = F.sum(length).over(before.rowsBetween(Window.unboundedPreceding, 0))
    return records.select("file", (end - length).alias("offset"), "record")


def _range(level: int, offset: Column) -> Column:
    """First offset of the range that holds `offset`, on a level from 1."""
    width = RANGE_BYTES * FAN_OUT ** (level - 1)
    return F.floor(offset / width) * width


def hash_tree(records: DataFrame, levels: int) -> DataFrame:
    """Nodes (level, file, offset, hash) of the trees of all files; level 0 has the records.

    A record that is listed twice counts once; a null record has the hash of an empty one.
    """
    digest = F.sha2(F.coalesce(F.col("record"), F.lit("")), 256)
    nodes = records.select("file", "offset", digest.alias("hash")).distinct()
    tree = nodes.withColumn("level", F.lit(0))
    for level in range(1, levels + 1):
        inside = F.array_sort(F.collect_list(F.struct("offset", "hash")))
        text = F.array_join(F.transform(inside, lambda n: F.concat_ws(":", n["offset"], n["hash"])), ",")
        nodes = nodes.groupBy("file", _range(level, F.col("offset")).alias("offset_")).agg(F.sha2(text, 256).alias("hash"))
        nodes = nodes.withColumnRenamed("offset_", "offset")
        tree = tree.unionByName(nodes.withColumn("level", F.lit(level)))
    return tree


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas: file, offset, finding, first_hash, second_hash.

    Both tables have (file, offset, record). `finding` is `changed`, or `missing` or `added` for
    records that only the first or only the second replica has.
    """
    top = max(df.agg(F.max("offset")).first()[0] or 0 for df in (first, second))
    levels = 1
    while RANGE_BYTES * FAN_OUT ** (levels - 1) <= top:
        levels += 1
    trees = [saved(hash_tree(df, levels), "hash-tree") for df in (first, second)]
    suspects = None
    for level in range(levels, -1, -1):
        sides = []
        for name, tree in zip(("first_hash", "second_hash"), trees):
            nodes = tree.filter(F.col("level") == level).select("file", "offset", F.col("hash").alias(name))
            if suspects is not None:
                above = nodes.withColumn("above", _range(level + 1, F.col("offset")))
                nodes = above.join(suspects, ["file", "above"], "left_semi").drop("above")
            sides.append(nodes)
        differing = sides[0].join(sides[1], ["file", "offset"], "full").filter(~F.col("first_hash").eqNullSafe(F.col("second_hash")))
        if level:
            suspects = saved(differing.select("file", F.col("offset").alias("above")).distinct(), "suspects")
    finding = F.when(F.col("second_hash").isNull(), "missing").when(F.col("first_hash").isNull(), "added").otherwise("changed")
    return differing.select("file", "offset", finding.alias("finding"), "first_hash", "second_hash")
