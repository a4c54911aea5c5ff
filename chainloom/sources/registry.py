"""Contract registry and ABI files.

The registry file is ``{group: {address: metadata}}``; ABI files live at
``<abi_prefix>GROUP/ADDRESS.json`` as ``{address, abi: [entries]}``. Both come
from a table of ``(path, body)`` rows, so any Spark source of config text
works (a folder read with ``wholetext``, a table, a stream).

Bad entries are not dropped silently: every registry entry yields a row, with
``reject_reason`` set when its metadata or ABI is unusable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTRACTS_PATH = "config/contracts.json"
ABI_PREFIX = "config/abis/"

REGISTRY_COLUMNS = [
    "group_name", "address", "name", "protocol", "type", "description",
    "version", "implementation", "abi_json", "reject_reason",
]


def _string_field(meta: Column, key: str) -> Column:
    """The value of ``key`` when it is a JSON string, else null."""
    v = F.variant_get(meta, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(meta, f"$.{key}", "string"))


def _is_string(meta: Column, key: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.variant_get(meta, f"$.{key}", "variant")) == "STRING", F.lit(False))


def abi_files(config_files: DataFrame, abi_prefix: str = ABI_PREFIX) -> DataFrame:
    """Every ABI file: group, lower-cased address, parse flag and entries.

    ``abi_ok`` is true when the file parses and ``abi`` is an array.
    """
    pattern = "^" + abi_prefix.replace(".", "\\.") + "([^/]+)/([^/]+)\\.json$"
    files = config_files.where(F.col("path").rlike(pattern)).select(
        F.regexp_extract("path", pattern, 1).alias("group_name"),
        F.lower(F.regexp_extract("path", pattern, 2)).alias("address"),
        F.try_parse_json("body").alias("doc"),
    )
    abi = F.variant_get(F.col("doc"), "$.abi", "variant")
    return files.select(
        "group_name",
        "address",
        F.coalesce(F.schema_of_variant(abi).startswith("ARRAY"), F.lit(False)).alias("abi_ok"),
        abi.alias("abi"),
    )


def load_contract_registry(
    config_files: DataFrame,
    contracts_path: str = CONTRACTS_PATH,
    abi_prefix: str = ABI_PREFIX,
) -> DataFrame:
    """One row per (group, address) registry entry with metadata and ABI.

    Addresses are lower-cased. ``implementation`` is read from
    ``implementation`` or, failing that, ``implementation_address``.
    ``reject_reason`` is ``bad_metadata`` (name, protocol or type missing or
    not a string), ``missing_abi`` (no file), ``bad_abi`` (file not parseable
    or ``abi`` not an array), else null; ``abi_json`` is set only for accepted
    rows.
    """
    doc = config_files.where(F.col("path") == contracts_path).select(
        F.try_parse_json("body").alias("doc")
    )
    groups = doc.select(
        F.explode(F.try_variant_get("doc", "$", "map<string,variant>")).alias("group_name", "g")
    )
    entries = groups.select(
        "group_name",
        F.explode(F.try_variant_get("g", "$", "map<string,variant>")).alias("raw_address", "meta"),
    )
    meta = F.col("meta")
    impl = F.coalesce(_string_field(meta, "implementation"), _string_field(meta, "implementation_address"))
    reg = entries.select(
        "group_name",
        F.lower("raw_address").alias("address"),
        _string_field(meta, "name").alias("name"),
        _string_field(meta, "protocol").alias("protocol"),
        _string_field(meta, "type").alias("type"),
        _string_field(meta, "description").alias("description"),
        _string_field(meta, "version").alias("version"),
        F.lower(impl).alias("implementation"),
        (_is_string(meta, "name") & _is_string(meta, "protocol") & _is_string(meta, "type")).alias("meta_ok"),
    )
    files = (
        abi_files(config_files, abi_prefix)
        .groupBy("group_name", "address")
        .agg(F.max("abi_ok").alias("abi_ok"), F.max_by(F.to_json("abi"), "abi_ok").alias("abi_text"))
        .withColumn("has_file", F.lit(True))
    )
    joined = reg.join(files, ["group_name", "address"], "left")
    reason = (
        F.when(~F.col("meta_ok"), F.lit("bad_metadata"))
        .when(F.col("has_file").isNull(), F.lit("missing_abi"))
        .when(~F.col("abi_ok"), F.lit("bad_abi"))
    )
    return joined.select(
        "group_name", "address", "name", "protocol", "type", "description", "version",
        "implementation",
        F.when(reason.isNull(), F.col("abi_text")).alias("abi_json"),
        reason.alias("reject_reason"),
    )


def accepted_registry(registry: DataFrame) -> DataFrame:
    """Registry rows without a reject reason."""
    return registry.where(F.col("reject_reason").isNull())
