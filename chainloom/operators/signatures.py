"""ABI entries per contract and the signature catalog used for decoding.

``resolve_proxy_abis`` gives a proxy the entries of its implementation's ABI
as well as its own. ``build_signature_catalog`` adds canonical signatures,
Keccak hashes and the parameter layout. Both work on the small, fixed-size
config table. Decoding joins to the resulting catalog; Spark knows its size and
picks the join.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chainloom.functions.abi import describe_entry
from chainloom.sources.registry import abi_files, accepted_registry

PARAM_SCHEMA = (
    "array<struct<pos:int,name:string,type:string,kind:string,indexed:boolean,"
    "topic:int,word:int>>"
)
DESCRIPTION_SCHEMA = (
    "struct<entry_type:string,name:string,signature:string,hash:string,n_topics:int,"
    f"n_inputs:int,anonymous:boolean,nested:boolean,params:{PARAM_SCHEMA},layout_json:string>"
)


@F.pandas_udf(StringType())
def _describe(entries: pd.Series) -> pd.Series:
    out = []
    for e in entries:
        d = describe_entry(e) if e is not None else None
        if d is not None:
            d.pop("_layout", None)
        out.append(json.dumps(d) if d is not None else None)
    return pd.Series(out, dtype=object)


def _entries(df: DataFrame, abi_col: str) -> DataFrame:
    return df.select(
        "*", F.explode(F.try_variant_get(F.col(abi_col), "$", "array<variant>")).alias("entry")
    ).withColumn("entry_json", F.to_json("entry")).drop("entry")


def resolve_proxy_abis(registry: DataFrame, config_files: DataFrame) -> DataFrame:
    """ABI entries per accepted contract, implementation entries included.

    One row per (address, entry_type, signature). When the proxy and its
    implementation both have an entry of the same type and signature, the
    proxy's own wins; ``from_implementation`` tells which side a row is from.
    Also carries the parsed layout used by decoding.
    """
    acc = accepted_registry(registry).select(
        "address", "implementation", F.parse_json("abi_json").alias("abi")
    )
    own = _entries(acc.select("address", "abi"), "abi").select(
        "address", "entry_json", F.lit(False).alias("from_implementation")
    )
    files = abi_files(config_files).where("abi_ok").select(
        F.col("address").alias("impl_address"), "abi"
    )
    impl = _entries(
        acc.where(F.col("implementation").isNotNull())
        .select("address", "implementation")
        .join(files, F.col("implementation") == F.col("impl_address")),
        "abi",
    ).select("address", "entry_json", F.lit(True).alias("from_implementation"))
    described = (
        own.unionByName(impl)
        .withColumn("d", F.from_json(_describe("entry_json"), DESCRIPTION_SCHEMA))
        .where(F.col("d").isNotNull())
        .select("address", "from_implementation", "d.*")
    )
    # own entries first, then implementation entries
    best = described.groupBy("address", "entry_type", "signature").agg(
        F.min_by(F.struct(*[c for c in described.columns if c not in ("address", "entry_type", "signature")]),
                 "from_implementation").alias("e")
    )
    return best.select("address", "entry_type", "signature", "e.*")


def build_signature_catalog(entries: DataFrame) -> DataFrame:
    """One row per contract and ABI event or function.

    ``hash`` is the Keccak-256 of the canonical signature: 32 bytes for
    events (topic0), the first 4 for functions (selector). ``n_topics`` is 1
    plus the indexed parameter count for events (anonymous events omit the
    1), null for functions.
    """
    return entries.select(
        "address", "entry_type", "signature", "name", "hash", "n_topics", "n_inputs",
        "anonymous", "nested", "params", "layout_json", "from_implementation",
    )


def event_catalog(catalog: DataFrame) -> DataFrame:
    """Events keyed by (address, topic0, n_topics), one entry per key.

    Proxy entries win over implementation entries, then the smallest
    signature, so a log never joins twice.
    """
    ev = catalog.where((F.col("entry_type") == "event") & ~F.col("anonymous"))
    return ev.groupBy("address", "hash", "n_topics").agg(
        F.min_by(F.struct("name", "signature", "params", "nested", "layout_json"),
                 F.struct("from_implementation", "signature")).alias("e")
    ).select(
        F.col("address").alias("ev_address"), F.col("hash").alias("ev_topic0"),
        F.col("n_topics").alias("ev_n_topics"), "e.*",
    )


def function_catalog(catalog: DataFrame) -> DataFrame:
    """Functions keyed by (address, selector), one entry per key."""
    fn = catalog.where(F.col("entry_type") == "function")
    return fn.groupBy("address", "hash").agg(
        F.min_by(F.struct("name", "signature", "params", "nested", "layout_json"),
                 F.struct("from_implementation", "signature")).alias("e")
    ).select(F.col("address").alias("fn_address"), F.col("hash").alias("fn_selector"), "e.*")
