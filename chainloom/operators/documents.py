"""Raw block documents: parsing, schema validation and block selection.

A document is one ``(path, line_no)`` row of the landed files. Each is parsed
once into a VARIANT; validation reads the VARIANT (presence, JSON type and
null checks per field) and the typed view is a cast of the same VARIANT, so
the body is parsed a single time however many tables are derived from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions.hexcodec import hex_to_long, hex_to_timestamp, is_hex

STRICT = "strict"
LENIENT = "lenient"

# Declared raw block schema: (key, JSON kind, may be null).
TX_FIELDS = [
    ("accessList", "array", False), ("blockHash", "string", False),
    ("blockNumber", "string", False), ("chainId", "string", True),
    ("from", "string", False), ("gas", "string", False),
    ("gasPrice", "string", False), ("hash", "string", False),
    ("input", "string", False), ("maxFeePerGas", "string", False),
    ("maxPriorityFeePerGas", "string", False), ("nonce", "string", False),
    ("r", "string", False), ("s", "string", False), ("to", "string", False),
    ("transactionIndex", "string", False), ("type", "string", False),
    ("v", "string", False), ("value", "string", False),
]
RECEIPT_FIELDS = [
    ("blockHash", "string", False), ("blockNumber", "string", False),
    ("contractAddress", "string", True), ("cumulativeGasUsed", "string", False),
    ("effectiveGasPrice", "string", False), ("from", "string", False),
    ("gasUsed", "string", False), ("logs", "array", False),
    ("logsBloom", "any", False), ("status", "string", False),
    ("to", "string", True), ("transactionHash", "string", False),
    ("transactionIndex", "string", False), ("type", "string", False),
]
LOG_FIELDS = [
    ("address", "string", False), ("blockHash", "string", False),
    ("blockNumber", "string", False), ("data", "string", False),
    ("logIndex", "string", False), ("removed", "boolean", False),
    ("topics", "array", False), ("transactionHash", "string", False),
    ("transactionIndex", "string", False),
]
BLOCK_FIELDS = [
    ("block", "string", False), ("timestamp", "string", False),
    ("transactions", "array", False), ("receipts", "array", False),
]
# Transaction keys the lenient profile lets be absent (legacy and
# contract-creation transactions); ``to`` may also be null there.
LENIENT_OPTIONAL_TX = {"accessList", "gasPrice", "maxFeePerGas", "maxPriorityFeePerGas", "to"}

_TX = ", ".join(
    f"`{k}`: string" for k, kind, _ in TX_FIELDS if kind == "string"
)
_LOG = (
    "struct<address:string,blockHash:string,blockNumber:string,data:string,logIndex:string,"
    "removed:boolean,topics:array<string>,transactionHash:string,transactionIndex:string>"
)
_RECEIPT = (
    "struct<blockHash:string,blockNumber:string,contractAddress:string,cumulativeGasUsed:string,"
    f"effectiveGasPrice:string,`from`:string,gasUsed:string,logs:array<{_LOG}>,status:string,"
    "`to`:string,transactionHash:string,transactionIndex:string,type:string>"
)
RAW_BLOCK_SCHEMA = (
    f"struct<block:string,timestamp:string,transactions:array<struct<{_TX}>>,"
    f"receipts:array<{_RECEIPT}>>"
)


#: The part of a block that its decoded form is made of.
DECODED_PART_SCHEMA = (
    "struct<block:string,timestamp:string,"
    "transactions:array<struct<hash:string,transactionIndex:string,`from`:string,`to`:string,input:string>>,"
    "receipts:array<struct<transactionHash:string,status:string,"
    "logs:array<struct<address:string,data:string,logIndex:string,removed:boolean,topics:array<string>>>>>>"
)


def distinct_documents(block_files: DataFrame, *carried: str) -> DataFrame:
    """One row per ``(path, line_no)``, with the ``carried`` columns, which depend on the path alone.

    Rows equal in path and line are copies, so any one of them stands for
    the document. The aggregation combines map-side, which keeps a heavily
    copied document from landing whole on one reducer.
    """
    return block_files.groupBy("path", "line_no").agg(
        F.first("body").alias("body"), F.max("landed_at").alias("landed_at"), *[F.first(c).alias(c) for c in carried]
    )


LAST_ITEM = "end of document"


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add ``doc``: the body as VARIANT, null when not one JSON value or when keys repeat.

    The JSON parser ignores whatever follows the first value. So the body is
    parsed as the first item of an array whose second and last item is known.
    """
    items = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(f',"{LAST_ITEM}"]')))
    alone = F.try_variant_get("_items", "$[1]", "string") == LAST_ITEM
    return docs.withColumn("_items", items).withColumn(
        "doc", F.when(alone, F.try_variant_get("_items", "$[0]", "variant"))
    ).drop("_items")


def _field_error(elem: Column, where: Column, key: str, kind: str, nullable: bool,
                 optional: bool, null_ok: bool) -> Column:
    """First failing rule of one field: missing key, JSON null, or wrong JSON type.

    Type checks avoid ``schema_of_variant`` on containers, which walks the
    whole value: arrays are recognised by a cast to ``array<variant>``,
    scalars by their (cheap) scalar schema.
    """
    v = F.variant_get(elem, f"$.{key}", "variant")
    field = F.lit(key) if where is None else F.concat(where, F.lit(f".{key}"))
    if kind == "string":
        type_ok = F.schema_of_variant(v) == "STRING"
    elif kind == "array":
        type_ok = F.try_variant_get(elem, f"$.{key}", "array<variant>").isNotNull()
    elif kind == "boolean":
        type_ok = F.schema_of_variant(v) == "BOOLEAN"
    else:
        type_ok = F.lit(True)
    missing = F.lit(None).cast("string") if optional else F.concat(F.lit("missing_key:"), field)
    null_err = F.lit(None).cast("string") if (nullable or null_ok or kind == "any") else F.concat(
        F.lit("null_value:"), field
    )
    return (
        F.when(v.isNull(), missing)
        .when(F.is_variant_null(v), null_err)
        .when(~type_ok, F.concat(F.lit("wrong_type:"), field))
    )


def _first_error(errors: list[Column]) -> Column:
    return F.coalesce(*errors)


def _items(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "array<variant>")


def _array_first_error(arr: Column, per_item) -> Column:
    """The first error that ``per_item`` (item, index) finds; the items after it aren't checked."""
    numbered = F.transform(arr, lambda item, i: F.struct(item.alias("item"), i.alias("i")))
    return F.aggregate(numbered, F.lit(None).cast("string"), lambda found, x: F.coalesce(found, per_item(x["item"], x["i"])))


def _variant_struct(fields, nested: dict[str, str] | None = None) -> str:
    """struct type with a VARIANT per field, or a given nested type for some."""
    nested = nested or {}
    return "struct<" + ",".join(f"`{k}`:{nested.get(k, 'variant')}" for k, _, _ in fields) + ">"


_LOG_V = _variant_struct(LOG_FIELDS, {"topics": "array<variant>"})
_RECEIPT_V = _variant_struct(RECEIPT_FIELDS, {"logs": f"array<{_LOG_V}>"})
_TX_V = _variant_struct(TX_FIELDS)
_DOC_V = _variant_struct(BLOCK_FIELDS, {"transactions": f"array<{_TX_V}>", "receipts": f"array<{_RECEIPT_V}>"})


def _scalar_ok(v: Column, kind: str, nullable: bool, optional: bool) -> Column:
    """A field of the VARIANT-leaved struct meets its rule (cheap scalar checks only)."""
    if kind == "any":
        return v.isNotNull()
    if kind == "array":
        ok = F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))
    elif kind == "boolean":
        ok = F.coalesce(F.schema_of_variant(v) == "BOOLEAN", F.lit(False))
    else:
        ok = F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))
    if nullable:
        ok = ok | F.coalesce(F.is_variant_null(v), F.lit(False))
    return v.isNull() | ok if optional else ok


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def valid_fast(doc: Column, profile: str = STRICT) -> Column:
    """True when the document meets the schema, checked in one typed pass.

    The whole document is read once into a struct whose leaves stay VARIANT
    (one traversal); each leaf then needs only a scalar type check. A
    document whose containers have the wrong shape fails the read and is
    reported not valid here; ``validation_error`` then names the first
    failing rule.
    """
    lenient = profile == LENIENT
    s = F.try_variant_get(doc, "$", _DOC_V)

    def tx_ok(t):
        return _all([
            _scalar_ok(t[k], kind, nul or (lenient and k == "to"), lenient and k in LENIENT_OPTIONAL_TX)
            for k, kind, nul in TX_FIELDS
        ])

    def log_ok(lg):
        return _all([
            lg[k].isNotNull() if k == "topics" else _scalar_ok(lg[k], kind, nul, False)
            for k, kind, nul in LOG_FIELDS
        ])

    def receipt_ok(r):
        own = _all([
            r[k].isNotNull() if k == "logs" else _scalar_ok(r[k], kind, nul, False)
            for k, kind, nul in RECEIPT_FIELDS
        ])
        return own & F.coalesce(F.forall(r["logs"], log_ok), F.lit(False))

    return F.coalesce(
        s.isNotNull()
        & _scalar_ok(s["block"], "string", False, False)
        & _scalar_ok(s["timestamp"], "string", False, False)
        & F.forall(s["transactions"], tx_ok)
        & F.forall(s["receipts"], receipt_ok),
        F.lit(False),
    )


def validation_error(doc: Column, profile: str = STRICT) -> Column:
    """First failing rule and field of a parsed document, null when valid.

    Valid documents, the common case, are recognised by ``valid_fast``; the
    rule-by-rule search for the first error runs only for the others.
    """
    return F.when(~valid_fast(doc, profile), detailed_error(doc, profile))


def detailed_error(doc: Column, profile: str = STRICT) -> Column:
    """First failing rule and field, checked key by key."""
    lenient = profile == LENIENT
    top = _first_error(
        [_field_error(doc, None, k, kind, nul, False, False) for k, kind, nul in BLOCK_FIELDS]
    )

    def tx_err(t, i):
        where = F.concat(F.lit("transactions["), i.cast("string"), F.lit("]"))
        return _first_error([
            _field_error(t, where, k, kind, nul,
                         optional=lenient and k in LENIENT_OPTIONAL_TX,
                         null_ok=lenient and k == "to")
            for k, kind, nul in TX_FIELDS
        ])

    def log_err(rwhere):
        def f(lg, j):
            where = F.concat(rwhere, F.lit(".logs["), j.cast("string"), F.lit("]"))
            return _first_error([
                _field_error(lg, where, k, kind, nul, False, False) for k, kind, nul in LOG_FIELDS
            ])
        return f

    def receipt_err(r, i):
        where = F.concat(F.lit("receipts["), i.cast("string"), F.lit("]"))
        own = _first_error([
            _field_error(r, where, k, kind, nul, False, False) for k, kind, nul in RECEIPT_FIELDS
        ])
        return F.coalesce(own, _array_first_error(_items(r, "$.logs"), log_err(where)))

    return (
        F.when(doc.isNull(), F.lit("invalid_json:document"))
        .when(F.try_variant_get(doc, "$", "map<string,variant>").isNull(), F.lit("not_object:document"))
        .otherwise(F.coalesce(
            top,
            _array_first_error(_items(doc, "$.transactions"), tx_err),
            _array_first_error(_items(doc, "$.receipts"), receipt_err),
        ))
    )


def validate_documents(docs: DataFrame, profile: str = STRICT) -> DataFrame:
    """Add ``valid`` and ``error`` to parsed documents."""
    err = validation_error(F.col("doc"), profile)
    return docs.withColumn("error", err).withColumn("valid", F.col("error").isNull())


def validate_blocks(block_files: DataFrame, profile: str = STRICT) -> DataFrame:
    """Check each distinct document against the raw block schema.

    ``profile`` is ``strict`` (every declared key present; only chainId,
    contractAddress and receipt ``to`` may be null) or ``lenient`` (legacy
    and contract-creation transactions may omit accessList, the fee fields
    and ``to``, and ``to`` may be null). ``error`` names the first failing
    rule and field.
    """
    docs = validate_documents(parse_documents(distinct_documents(block_files)), profile)
    return docs.select("path", "line_no", "valid", "error")


def typed_block(doc: Column, schema: str = RAW_BLOCK_SCHEMA) -> Column:
    """The document, or the part that ``schema`` names, as a typed struct (string values, typed arrays)."""
    return F.try_variant_get(doc, "$", schema)


def valid_typed_documents(block_files: DataFrame, profile: str = LENIENT) -> DataFrame:
    """Distinct documents valid under ``profile`` with typed content.

    Columns: path, line_no, landed_at, block_number, block_timestamp, blk and
    ``process_ok``: the document would also be stored by ``process_blocks``
    (strictly valid, non-empty, decodable).
    """
    return typed_documents(distinct_documents(block_files), profile)


def typed_documents(docs: DataFrame, profile: str = LENIENT) -> DataFrame:
    """``valid_typed_documents`` for documents already distinct (batch or stream)."""
    docs = validate_documents(parse_documents(docs), profile)
    blk = typed_block(F.col("doc"))
    strict_ok = validation_error(F.col("doc"), STRICT).isNull() if profile != STRICT else F.lit(True)
    typed = docs.select(
        "path", "line_no", "landed_at", "valid", "body",
        F.when(F.col("valid"), blk).alias("blk"),
        F.when(F.col("valid"), strict_ok).alias("strict_ok"),
    )
    # Invalid documents keep a null ``blk``, so exploding it yields nothing.
    # (Filtering on ``valid`` would be pushed below the projection and
    # repeat the parse and the checks inside the filter.)
    return typed.select(
        "path", "line_no", "landed_at",
        hex_to_long(F.col("blk.block")).alias("block_number"),
        hex_to_timestamp(F.col("blk.timestamp")).alias("block_timestamp"),
        "blk",
        (F.col("valid") & F.col("strict_ok") & decoding_error(F.col("blk")).isNull()
         & (F.length("body") > 0)).alias("process_ok"),
    )


def latest_per_block(docs: DataFrame) -> DataFrame:
    """Keep one document per block number.

    The winner is the latest ``landed_at``, then the greatest path and
    line. The choice is made on a key-only projection (partial aggregation
    combines repeated blocks map-side), then joined back on
    ``(path, line_no)``, which the distinct step already partitioned by.
    """
    keys = docs.select("block_number", "path", "line_no", "landed_at")
    win = keys.groupBy("block_number").agg(
        F.max_by(F.struct("path", "line_no"), F.struct("landed_at", "path", "line_no")).alias("w")
    ).select(F.col("w.path").alias("path"), F.col("w.line_no").alias("line_no"))
    return docs.join(win, ["path", "line_no"], "left_semi")


def block_documents(block_files: DataFrame, profile: str = LENIENT) -> DataFrame:
    """Valid documents, one per payload block number (see ``latest_per_block``)."""
    return latest_per_block(valid_typed_documents(block_files, profile))


def decoding_error(blk: Column) -> Column:
    """Why a valid document cannot be decoded, or null."""
    return (
        F.when(F.size(blk["transactions"]) == 0, F.lit("empty transactions"))
        .when(F.size(blk["receipts"]) == 0, F.lit("empty receipts"))
        .when(~F.coalesce(is_hex(blk["block"]), F.lit(False)) | hex_to_long(blk["block"]).isNull(),
              F.lit("block number is not hex"))
        .when(~F.coalesce(is_hex(blk["timestamp"]), F.lit(False)) | hex_to_long(blk["timestamp"]).isNull(),
              F.lit("timestamp is not hex"))
    )


def latest_valid_per_block(block_files: DataFrame, processed_only: bool = False) -> DataFrame:
    """One valid document per payload block number, in a single shuffle.

    Every landed row is parsed once, map-side, and checked under the lenient
    profile (with ``processed_only``, as ``process_blocks`` would instead:
    strictly valid, non-empty, decodable). The rows are then grouped by
    payload block number and the latest landed document wins, then the
    greatest path and line. Repeated copies of a document fold in the
    map-side partial aggregate, so neither copies nor a block landed many
    times concentrate on one reducer. The parsed VARIANT is what crosses the
    shuffle; the typed view, and ``process_ok`` when a job reads it, are
    taken after it.

    Columns as ``valid_typed_documents``.
    """
    p = parse_documents(block_files.select("path", "line_no", "landed_at", "body"))
    if processed_only:
        p = p.withColumn("blk", typed_block(F.col("doc")))
        keep = (validation_error(F.col("doc"), STRICT).isNull()
                & decoding_error(F.col("blk")).isNull() & (F.length("body") > 0))
    else:
        keep = validation_error(F.col("doc"), LENIENT).isNull()
    number = hex_to_long(F.try_variant_get(F.col("doc"), "$.block", "string"))
    checked = p.select("path", "line_no", "landed_at", "doc", number.alias("block_number"), keep.alias("keep"))
    # Rows that fail the check get a null ordering key, which max_by skips.
    # (A filter here would be pushed below the projection and repeat the
    # parse and the checks inside it.)
    win = checked.groupBy("block_number").agg(
        F.max_by(F.struct("path", "line_no", "landed_at", "doc"),
                 F.when(F.col("keep"), F.struct("landed_at", "path", "line_no"))).alias("w")
    ).where(F.col("w").isNotNull())
    # typed in a step of its own: every use of an expression would type the whole document again
    win = win.select("block_number", "w.*", typed_block(F.col("w.doc")).alias("blk"))
    process_ok = F.lit(True) if processed_only else (
        validation_error(F.col("doc"), STRICT).isNull() & decoding_error(F.col("blk")).isNull())
    return win.select(
        "path", "line_no", "landed_at", "block_number",
        hex_to_timestamp(F.col("blk.timestamp")).alias("block_timestamp"),
        "blk",
        process_ok.alias("process_ok"),
    )
