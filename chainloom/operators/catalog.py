"""Bucket listings and the object catalog.

A listing is the set of ``bucket_objects`` rows sharing one ``listed_at``.
The catalog is the indexer's own table of objects, keyed by ``path``. Jobs
here classify names, compare listings, upsert the catalog and pick blocks
from it. Listing times are found with a grouped aggregate (one row per
listing) rather than a global window, so no step funnels the listing through
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainloom.functions.paths import (
    block_number_from_path,
    file_type,
)

LISTING_COLUMNS = ["name", "size", "updated", "time_created", "md5_hash", "generation", "metageneration"]
CATALOG_COLUMNS = ["path", "block_number", "file_type", "size", "updated_at"]


def listing_times(bucket_objects: DataFrame) -> DataFrame:
    """One row per listing, newest first: ``listed_at`` and ``rank`` (1 = latest).

    The window runs over the grouped listing times, one row per listing, not
    over objects.
    """
    times = bucket_objects.groupBy("listed_at").agg(F.count(F.lit(1)).alias("objects"))
    return times.withColumn("rank", F.row_number().over(Window.orderBy(F.col("listed_at").desc())))


def listing(bucket_objects: DataFrame, rank: int = 1) -> DataFrame:
    """Objects of one listing: 1 for the latest, 2 for the one before, and so on."""
    t = listing_times(bucket_objects).where(F.col("rank") == rank).select("listed_at")
    return bucket_objects.join(F.broadcast(t), "listed_at", "left_semi")


def listing_at(bucket_objects: DataFrame, listed_at) -> DataFrame:
    """Objects of the listing taken at ``listed_at``."""
    return bucket_objects.where(F.col("listed_at") == F.lit(listed_at))


def _with_prefix(df: DataFrame, col: str, prefix: str | None) -> DataFrame:
    if prefix:
        return df.where(F.col(col).startswith(prefix))
    return df


def list_objects(bucket_objects: DataFrame, prefix: str = "", listed_at=None) -> DataFrame:
    """Objects of a listing (default the latest) whose name starts with ``prefix``."""
    objs = listing(bucket_objects) if listed_at is None else listing_at(bucket_objects, listed_at)
    return _with_prefix(objs, "name", prefix).select(*LISTING_COLUMNS)


def classify_objects(objects: DataFrame, name_col: str = "name") -> DataFrame:
    """Add ``file_type`` and ``block_number`` read from each object name."""
    n = F.col(name_col)
    return objects.select(
        n.alias("name"), file_type(n).alias("file_type"), block_number_from_path(n).alias("block_number")
    )


def objects_updated_since(bucket_objects: DataFrame, since, prefix: str = "") -> DataFrame:
    """Latest-listing objects updated or created strictly after ``since``."""
    objs = _with_prefix(listing(bucket_objects), "name", prefix)
    ts = F.lit(since).cast("timestamp")
    later = F.coalesce(F.col("updated") > ts, F.lit(False)) | F.coalesce(F.col("time_created") > ts, F.lit(False))
    return objs.where(later).select("name", "updated", "time_created")


def _present_text(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _present_number(c: Column) -> Column:
    return c.isNotNull() & (c != 0)


def fingerprint_objects(objects: DataFrame) -> DataFrame:
    """Content and version identifiers from object metadata.

    ``content_id``: the MD5 hash, else ``generation_E`` (E the update time in
    whole epoch seconds), else ``size_name``. ``version_id``:
    ``generation_metageneration``, else the MD5 hash, else ``E_size``, else
    the size. Zero, empty and null values count as missing.
    """
    md5, gen, meta, size = F.col("md5_hash"), F.col("generation"), F.col("metageneration"), F.col("size")
    epoch = F.unix_seconds(F.col("updated"))
    content = (
        F.when(_present_text(md5), md5)
        .when(_present_number(gen), F.concat_ws("_", gen.cast("string"), epoch.cast("string")))
        .otherwise(F.concat_ws("_", size.cast("string"), F.col("name")))
    )
    version = (
        F.when(_present_number(gen) & _present_number(meta), F.concat_ws("_", gen.cast("string"), meta.cast("string")))
        .when(_present_text(md5), md5)
        .when(_present_number(epoch) & _present_number(size), F.concat_ws("_", epoch.cast("string"), size.cast("string")))
        .otherwise(size.cast("string"))
    )
    return objects.select("name", content.alias("content_id"), version.alias("version_id"))


def diff_object_snapshots(bucket_objects: DataFrame, prefix: str = "") -> DataFrame:
    """Classify names as ``new``, ``deleted`` or ``changed`` between the last two listings.

    Changed means generation, metageneration or MD5 differ, a null equal only
    to a null. Unchanged names give no row.
    """
    cols = ["name", "generation", "metageneration", "md5_hash"]
    cur = _with_prefix(listing(bucket_objects, 1), "name", prefix).select(*cols)
    prev = _with_prefix(listing(bucket_objects, 2), "name", prefix).select(
        *[F.col(c).alias(f"p_{c}") for c in cols]
    )
    j = cur.join(prev, cur["name"] == prev["p_name"], "full_outer")
    same = (
        F.col("generation").eqNullSafe(F.col("p_generation"))
        & F.col("metageneration").eqNullSafe(F.col("p_metageneration"))
        & F.col("md5_hash").eqNullSafe(F.col("p_md5_hash"))
    )
    change = (
        F.when(F.col("p_name").isNull(), F.lit("new"))
        .when(F.col("name").isNull(), F.lit("deleted"))
        .when(~same, F.lit("changed"))
    )
    return j.select(F.coalesce("name", "p_name").alias("name"), change.alias("change")).where(
        F.col("change").isNotNull()
    )


def catalog_rows_from_listing(objects: DataFrame) -> DataFrame:
    """Listing rows in catalog form: path, block_number, file_type, size, updated_at."""
    n = F.col("name")
    return objects.select(
        n.alias("path"),
        block_number_from_path(n).alias("block_number"),
        file_type(n).alias("file_type"),
        F.col("size"),
        F.col("updated").alias("updated_at"),
    )


def sync_object_catalog(object_catalog: DataFrame, bucket_objects: DataFrame,
                        limit: int | None = None) -> DataFrame:
    """The catalog after upserting the latest listing; rows are never deleted.

    Listed objects replace catalog rows of the same path; catalog rows not
    listed stay. With ``limit`` only the first ``limit`` names in name order
    are upserted. ``listed_count`` is the number of listed objects considered.
    """
    objs = listing(bucket_objects)
    if limit is not None:
        objs = objs.orderBy("name").limit(limit)
    new = catalog_rows_from_listing(objs)
    kept = object_catalog.select(*CATALOG_COLUMNS).join(new.select("path"), "path", "left_anti")
    merged = kept.unionByName(new)
    listed = new.count()
    return merged.withColumn("listed_count", F.lit(listed).cast("bigint"))


def select_available_blocks(object_catalog: DataFrame, file_type_: str = "raw",
                            min_block: int | None = None, max_block: int | None = None,
                            limit: int | None = None) -> DataFrame:
    """Catalog paths of one file type within optional inclusive bounds.

    Rows without a block number qualify only when no bound is set. With
    ``limit``, the rows of lowest block number (then path) are kept.
    """
    df = object_catalog.where(F.col("file_type") == file_type_)
    if min_block is not None:
        df = df.where(F.col("block_number") >= min_block)
    if max_block is not None:
        df = df.where(F.col("block_number") <= max_block)
    df = df.select("path", "block_number")
    if limit is not None:
        df = df.orderBy(F.col("block_number").asc_nulls_last(), "path").limit(limit)
    return df


def select_blocks_by_number(numbers: DataFrame, object_catalog: DataFrame,
                            file_type_: str = "raw") -> DataFrame:
    """Requested block numbers with ``found`` and the smallest catalog path of that type."""
    req = numbers.select(F.col("block_number").cast("bigint").alias("block_number")).where(
        F.col("block_number").isNotNull()
    ).distinct()
    have = (
        object_catalog.where((F.col("file_type") == file_type_) & F.col("block_number").isNotNull())
        .groupBy("block_number")
        .agg(F.min("path").alias("path"))
    )
    j = req.join(have, "block_number", "left")
    return j.select("block_number", F.col("path").isNotNull().alias("found"), "path")


def sample_blocks(object_catalog: DataFrame, count: int, seed: int, prefix: str = "raw/") -> DataFrame:
    """``count`` distinct catalog paths chosen at random, or all when fewer exist.

    Each path's rank is a seeded 64-bit hash, so the same seed gives the same
    sample and the choice is uniform. The top-``count`` selection is planned
    as a per-partition top-k followed by a merge, so no task sees more than
    ``count`` rows per partition.
    """
    cand = _with_prefix(object_catalog.select("path").distinct(), "path", prefix)
    return cand.orderBy(F.xxhash64(F.lit(seed), F.col("path")), "path").limit(count).select("path")


def decoded_block_numbers(object_catalog: DataFrame, bucket_objects: DataFrame) -> DataFrame:
    """Distinct block numbers that have a decoded object.

    Either the catalog lists a ``decoded`` file for the number or the latest
    listing holds ``decoded/N.json``.
    """
    from_catalog = object_catalog.where(
        (F.col("file_type") == "decoded") & F.col("block_number").isNotNull()
    ).select("block_number")
    pat = r"^decoded/(\d+)\.json$"
    from_listing = listing(bucket_objects).where(F.col("name").rlike(pat)).select(
        F.regexp_extract("name", pat, 1).try_cast("bigint").alias("block_number")
    ).where(F.col("block_number").isNotNull())
    return from_catalog.unionByName(from_listing).distinct()


def skip_decoded_blocks(numbers: DataFrame, object_catalog: DataFrame, bucket_objects: DataFrame,
                        force: bool = False) -> DataFrame:
    """Split block numbers into those to process and those already decoded.

    One row per distinct number: ``skip`` and reason ``already_decoded`` when
    a decoded object exists and ``force`` is false.
    """
    req = numbers.select(F.col("block_number").cast("bigint").alias("block_number")).where(
        F.col("block_number").isNotNull()
    ).distinct()
    if force:
        return req.select("block_number", F.lit(False).alias("skip"), F.lit(None).cast("string").alias("reason"))
    dec = decoded_block_numbers(object_catalog, bucket_objects).withColumn("_decoded", F.lit(True))
    j = req.join(dec, "block_number", "left")
    skip = F.coalesce(F.col("_decoded"), F.lit(False))
    return j.select(
        "block_number", skip.alias("skip"),
        F.when(skip, F.lit("already_decoded")).alias("reason"),
    )
