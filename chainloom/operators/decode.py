"""Decoding logs and calls against the signature catalog.

Both are a broadcast join to the (small, size-checked) catalog followed by
projections. Flat parameter layouts (address, bool, intN, uintN, bytesN,
string, bytes) are decoded by Spark expressions: 32-byte words are sliced
out of topics and data with ``substring`` and converted in the JVM. Only
rows whose matched entry has arrays or tuples take an Arrow-batched Python
step, and only for those rows.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chainloom.functions.abi import decode_event, decode_params
from chainloom.functions.hexcodec import (
    hex_to_long,
    word_to_int_text,
    word_to_uint_text,
)
from chainloom.operators.signatures import event_catalog, function_catalog

DECODE_LOG_COLUMNS = [
    "block_number", "tx_hash", "log_index", "contract", "type", "signature", "name",
    "attributes", "topics", "data", "removed", "decode_error",
]
DECODE_CALL_COLUMNS = [
    "block_number", "position", "tx_hash", "type", "selector", "name", "args", "data",
]
_RESULT_SCHEMA = "struct<args:map<string,string>,error:string>"


def _hexbody(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, "^0[xX]", ""))


def _decode_word(kind: Column, typ: Column, w: Column) -> Column:
    return (
        F.when(kind == "address", F.concat(F.lit("0x"), F.substring(w, 25, 40)))
        .when(kind == "uint", word_to_uint_text(w))
        .when(kind == "int", word_to_int_text(w))
        .when(kind == "bool", F.when(F.regexp_replace(w, "0", "") == "", F.lit("false")).otherwise(F.lit("true")))
        .when(kind == "bytesN", F.concat(
            F.lit("0x"),
            w.substr(F.lit(1), F.regexp_extract(typ, "^bytes(\\d+)$", 1).cast("int") * 2),
        ))
        .when(kind == "topic_hash", F.concat(F.lit("0x"), w))
    )


_ZERO48 = "0" * 48


def _word_to_long(w: Column) -> Column:
    """BIGINT of a clean 64-digit hex word, null when it does not fit."""
    return F.when(F.substring(w, 1, 48) == _ZERO48, F.conv(F.substring(w, 49, 16), 16, 10).try_cast("bigint"))


def with_hex_body(df: DataFrame, data_col: str, topics_col: str | None) -> DataFrame:
    """Add the cleaned data (``_d``), its byte length, a hex check and cleaned topics.

    Computed once per row, so the per-parameter steps below only slice them.
    """
    d = _hexbody(F.col(data_col))
    out = df.withColumn("_d", d).withColumn("_nb", F.floor(F.length("_d") / 2).cast("bigint")).withColumn(
        "_dok", F.coalesce((F.length("_d") % 2 == 0) & F.col("_d").rlike("^[0-9a-f]*$"), F.lit(False))
    )
    if topics_col is not None:
        out = out.withColumn("_th", F.transform(F.col(topics_col), lambda t: _hexbody(t)))
    else:
        out = out.withColumn("_th", F.array().cast("array<string>"))
    return out


def _native_values(params: Column) -> Column:
    """array<struct<name, value, error>> for a flat layout.

    Runs in stages, each materialising its fields, so no stage re-evaluates
    an earlier one: slice the word, check it and read offsets, read lengths,
    then convert. Uses the per-row columns of ``with_hex_body``.
    """
    d, nb, th = F.col("_d"), F.col("_nb"), F.col("_th")
    s1 = F.transform(params, lambda p: F.named_struct(
        F.lit("name"), p["name"], F.lit("kind"), p["kind"], F.lit("type"), p["type"],
        F.lit("indexed"), p["indexed"],
        F.lit("missing"), p["indexed"] & F.coalesce(p["topic"] + 1 > F.size(th), F.lit(True)),
        F.lit("w"), F.when(p["indexed"], F.try_element_at(th, p["topic"] + 1)).otherwise(
            F.substring(d, p["word"] * 64 + 1, 64)),
    ))
    s2 = F.transform(s1, lambda q: F.named_struct(
        F.lit("name"), q["name"], F.lit("kind"), q["kind"], F.lit("type"), q["type"],
        F.lit("indexed"), q["indexed"], F.lit("missing"), q["missing"], F.lit("w"), q["w"],
        F.lit("wok"), F.coalesce((F.length(q["w"]) == 64) & q["w"].rlike("^[0-9a-f]{64}$"), F.lit(False)),
        F.lit("dyn"), ~q["indexed"] & q["kind"].isin("string", "bytes"),
        F.lit("off"), F.coalesce(F.least(_word_to_long(q["w"]), nb + 1), nb + 1),
    ))
    s3 = F.transform(s2, lambda r: F.named_struct(
        F.lit("name"), r["name"], F.lit("kind"), r["kind"], F.lit("type"), r["type"],
        F.lit("indexed"), r["indexed"], F.lit("missing"), r["missing"], F.lit("w"), r["w"],
        F.lit("wok"), r["wok"], F.lit("dyn"), r["dyn"], F.lit("off"), r["off"],
        F.lit("ln"), F.when(r["dyn"], F.coalesce(
            F.least(_word_to_long(F.substring(d, r["off"] * 2 + 1, 64)), nb + 1), nb + 1)),
    ))

    def convert(x):
        content = F.substring(d, (x["off"] + 32) * 2 + 1, x["ln"] * 2)
        text = F.try_validate_utf8(F.unhex(content).cast("string"))
        dyn_value = F.when(x["kind"] == "string", text).otherwise(F.concat(F.lit("0x"), content))
        error = (
            F.when(x["missing"], F.lit("missing topic"))
            .when(~x["indexed"] & ~F.col("_dok"), F.lit("data is not hex"))
            .when(~x["wok"], F.lit("data too short"))
            .when(x["dyn"] & (x["off"] + 32 > nb), F.lit("offset out of range"))
            .when(x["dyn"] & (x["off"] + 32 + x["ln"] > nb), F.lit("length out of range"))
            .when((x["kind"] == "string") & x["dyn"] & text.isNull(), F.lit("text is not UTF-8"))
        )
        value = F.when(error.isNull(), F.when(x["dyn"], dyn_value).otherwise(
            _decode_word(x["kind"], x["type"], x["w"])))
        return F.named_struct(F.lit("name"), x["name"], F.lit("value"), value, F.lit("error"), error)

    return F.transform(s3, convert)


@F.pandas_udf(StringType())
def _decode_nested(layout: pd.Series, topics: pd.Series, data: pd.Series) -> pd.Series:
    out = []
    for lay, tps, dat in zip(layout, topics, data):
        if lay is None or dat is None:
            out.append(json.dumps({"args": None, "error": "no data"}))
            continue
        if tps is None:
            args, err = decode_params(lay, dat)
        else:
            args, err = decode_event(lay, list(tps), dat)
        out.append(json.dumps({"args": args, "error": err}))
    return pd.Series(out, dtype=object)


def _decode_columns(df: DataFrame, matched: Column, params: Column, nested: Column, layout: Column,
                    topics: Column, data: Column, is_event: bool, use_python: bool) -> DataFrame:
    """Add ``_dec`` (struct<args, error>) by the native path or, for nested layouts, the Arrow path.

    The native values are materialised once in ``_vals``. The Arrow step is
    planned only when the catalog has nested entries and receives values
    only for rows matched to such an entry.
    """
    df = df.withColumn("_vals", F.when(matched, _native_values(params)))
    native_err = F.try_element_at(F.filter("_vals", lambda v: v["error"].isNotNull()), F.lit(1))["error"]
    df = df.withColumn("_nerr", native_err)
    # a generated name can repeat a declared one; the later parameter wins, as map keys are unique
    names = F.transform("_vals", lambda v: v["name"])
    last_of_name = F.when(F.size(F.array_distinct(names)) == F.size(names), F.col("_vals")).otherwise(
        F.filter("_vals", lambda v, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), v["name"]))
    )
    native = F.struct(
        F.when(F.col("_nerr").isNull(), F.map_from_entries(
            F.transform(last_of_name, lambda v: F.struct(v["name"], v["value"]))
        )).alias("args"),
        F.col("_nerr").alias("error"),
    )
    if use_python:
        py_topics = F.when(nested, topics) if is_event else F.lit(None).cast("array<string>")
        py = F.from_json(
            _decode_nested(F.when(nested, layout), py_topics, F.when(nested, data)),
            _RESULT_SCHEMA,
        )
        dec = F.when(nested, py).otherwise(native)
    else:
        dec = native
    return df.withColumn("_dec", F.when(matched, dec)).drop("_vals", "_nerr", "_d", "_nb", "_dok", "_th")


def _has_nested(cat: DataFrame) -> bool:
    return cat.where("nested").limit(1).count() > 0


def decode_logs(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decode each log by the event of its address with its topic0 and topic count.

    Matched and decodable: ``type`` decoded with ``name`` and ``attributes``;
    topics and data null. Otherwise ``type`` encoded with topics and data
    kept; ``decode_error`` says why when an event matched but its data did
    not fit. ``signature`` is topic0. Extra input columns are kept.
    """
    ev = event_catalog(catalog)
    use_python = _has_nested(ev)
    j = logs.join(
        ev,
        (F.col("address") == F.col("ev_address"))
        & (F.col("topic0") == F.col("ev_topic0"))
        & (F.col("n_topics") == F.col("ev_n_topics")),
        "left",
    )
    matched = F.col("ev_address").isNotNull()
    j = _decode_columns(with_hex_body(j, "data", "topics"), matched, F.col("params"), F.col("nested"),
                        F.col("layout_json"), F.col("topics"), F.col("data"), True, use_python)
    ok = matched & F.col("_dec.error").isNull()
    extra = [c for c in logs.columns if c not in DECODE_LOG_COLUMNS and c not in ("address", "topic0", "n_topics")]
    return j.select(
        "block_number", "tx_hash", "log_index",
        F.col("address").alias("contract"),
        F.when(ok, F.lit("decoded")).otherwise(F.lit("encoded")).alias("type"),
        F.col("topic0").alias("signature"),
        F.when(ok, F.col("name")).alias("name"),
        F.when(ok, F.col("_dec.args")).alias("attributes"),
        F.when(~ok, F.col("topics")).alias("topics"),
        F.when(~ok, F.col("data")).alias("data"),
        "removed",
        F.when(matched, F.col("_dec.error")).alias("decode_error"),
        F.col("n_topics"),
        F.when(matched, F.col("name")).alias("matched_event"),
        *extra,
    )


def decode_calls(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Decode each transaction's input against the called contract's functions.

    Decoded when ``to_address`` is catalogued, the input is longer than
    ``0x``, a function has the input's 4-byte selector and the arguments fit
    the ABI layout. Otherwise encoded with ``data`` the input.
    """
    fn = function_catalog(catalog)
    use_python = _has_nested(fn)
    sel = F.lower(F.substring("input", 1, 10))
    j = transactions.withColumn("_sel", F.when(F.length("input") >= 10, sel)).join(
        fn,
        (F.col("to_address") == F.col("fn_address")) & (F.col("_sel") == F.col("fn_selector")),
        "left",
    )
    matched = F.col("fn_address").isNotNull()
    j = j.withColumn("_body", F.when(matched, F.substring("input", 11, 1 << 30)))
    j = _decode_columns(with_hex_body(j, "_body", None), matched, F.col("params"), F.col("nested"),
                        F.col("layout_json"), F.lit(None), F.col("_body"), False, use_python).drop("_body")
    ok = matched & F.col("_dec.error").isNull()
    extra = [c for c in transactions.columns if c not in DECODE_CALL_COLUMNS and c != "input"]
    return j.select(
        "block_number", "position", "tx_hash",
        F.when(ok, F.lit("decoded")).otherwise(F.lit("encoded")).alias("type"),
        F.when(ok, F.col("fn_selector")).alias("selector"),
        F.when(ok, F.col("name")).alias("name"),
        F.when(ok, F.col("_dec.args")).alias("args"),
        F.when(~ok, F.col("input")).alias("data"),
        F.col("input"),
        F.when(matched, F.col("_dec.error")).alias("decode_error"),
        *[c for c in extra if c not in ("position",)],
    )
