"""Ready-to-run jobs: each takes a session and the folder of input tables.

Every function here reads the indexer's input tables (``NAME.parquet`` under
``folder``), composes the operators and returns a DataFrame. Jobs that must
write (decoded blocks, ledger rows, stream sinks) write under a fresh folder
of the session's shared work root and return what they wrote.

Parameters a job needs and the inputs do not carry (a time, a block range,
a status) default to values read from the inputs themselves, so each job
covers the whole of its tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.paths import decoded_path, feed_path, raw_path
from chainloom.operators import analytics, archive, catalog, earnings, events, graphs, holdings, ledger, monitoring, ownership, price_index
from chainloom.operators.assemble import paired_gas
from chainloom.operators.documents import typed_documents
from chainloom.operators.documents import validate_blocks as _validate_blocks
from chainloom.operators.feed import filter_watched_blocks as _filter_watched_blocks
from chainloom.operators.pairing import join_tx_receipts as _join_tx_receipts
from chainloom.operators.pairing import reconcile_tx_receipts as _reconcile_tx_receipts
from chainloom.plans import pipeline
from chainloom.plans.context import Indexer
from chainloom.plans.remapping import MappedEvents
from chainloom.session import new_run_folder
from chainloom.sources import notifications, raw_blocks, worklist
from chainloom.streaming import jobs as streams

# ---------------------------------------------------------------- decoding


def contract_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Logs and total price per registered contract and event name."""
    ix = Indexer(spark, folder)
    return analytics.contract_event_summary(ix.decoded_logs, ix.registry)


def validate_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Validity and first error of every distinct raw document (strict profile)."""
    ix = Indexer(spark, folder)
    return _validate_blocks(ix.tables.block_files)


def flatten_transactions(spark: SparkSession, folder: str) -> DataFrame:
    from chainloom.operators.flatten import TRANSACTION_COLUMNS

    return Indexer(spark, folder).transactions.select(*TRANSACTION_COLUMNS)


def flatten_receipts(spark: SparkSession, folder: str) -> DataFrame:
    from chainloom.operators.flatten import RECEIPT_COLUMNS

    return Indexer(spark, folder).receipts.select(*RECEIPT_COLUMNS)


def flatten_logs(spark: SparkSession, folder: str) -> DataFrame:
    from chainloom.operators.flatten import LOG_COLUMNS

    return Indexer(spark, folder).logs.select(*LOG_COLUMNS)


def join_tx_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return _join_tx_receipts(Indexer(spark, folder).valid_documents)


def reconcile_tx_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return _reconcile_tx_receipts(Indexer(spark, folder).valid_documents)


def load_contract_registry(spark: SparkSession, folder: str) -> DataFrame:
    return Indexer(spark, folder).registry


def resolve_proxy_abis(spark: SparkSession, folder: str) -> DataFrame:
    return Indexer(spark, folder).abi_entries.select(
        "address", "entry_type", "signature", "name", "from_implementation"
    )


def build_signature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return Indexer(spark, folder).catalog.select(
        "address", "entry_type", "signature", "name", "hash", "n_topics", "n_inputs"
    )


def decode_logs(spark: SparkSession, folder: str) -> DataFrame:
    from chainloom.operators.decode import DECODE_LOG_COLUMNS

    return Indexer(spark, folder).decoded_logs.select(*DECODE_LOG_COLUMNS)


def decode_calls(spark: SparkSession, folder: str) -> DataFrame:
    from chainloom.operators.decode import DECODE_CALL_COLUMNS

    return Indexer(spark, folder).decoded_calls.select(*DECODE_CALL_COLUMNS)


def enrich_with_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Registry metadata of each log's emitting contract, with a membership flag."""
    ix = Indexer(spark, folder)
    reg = ix.accepted.select(
        F.col("address"), F.lit(True).alias("known"), F.col("name").alias("contract_name"), "protocol",
        F.col("type").alias("contract_type"), "group_name",
    )
    j = ix.logs.join(reg, "address", "left")
    return j.select(
        "block_number", "tx_hash", "log_index", "address", F.coalesce("known", F.lit(False)).alias("known"),
        "contract_name", "protocol", "contract_type", "group_name",
    )


def decode_coverage(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    return analytics.decode_coverage(ix.decoded_logs, ix.registry)


def unknown_selectors(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    return analytics.unknown_selectors(ix.decoded_calls, ix.registry)


def assemble_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return Indexer(spark, folder).assembled.drop("path", "line_no")


def failed_transactions_by_function(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.failed_transactions_by_function(Indexer(spark, folder).assembled)


def gas_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.gas_by_contract(paired_gas(Indexer(spark, folder).block_documents))


def removed_log_report(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.removed_log_report(Indexer(spark, folder).decoded_logs)


# ------------------------------------------------------------------ events


def transfer_events(spark: SparkSession, folder: str) -> DataFrame:
    return Indexer(spark, folder).transfers.select(*events.TRANSFER_COLUMNS)


def mint_events(spark: SparkSession, folder: str) -> DataFrame:
    return Indexer(spark, folder).mints.drop("block_number")


def trade_events(spark: SparkSession, folder: str) -> DataFrame:
    return Indexer(spark, folder).trades.drop("block_number")


def royalty_events(spark: SparkSession, folder: str) -> DataFrame:
    return Indexer(spark, folder).royalties.drop("block_number", "receiver")


def upgrade_events(spark: SparkSession, folder: str) -> DataFrame:
    return Indexer(spark, folder).upgrades.drop("block_number")


def attach_events(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    return events.attach_events(ix.assembled, ix.derived_events)


def index_nft_events(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the five event tables, store them, and attach them to decoded transactions.

    Each table is written under the job's store folder as
    ``events/<kind>/``; the result is the decoded transactions with their
    events.
    """
    ix = Indexer(spark, folder)
    root = f"{ix.store.root}/events"
    for kind, df in (("transfer", ix.transfers), ("mint", ix.mints), ("trade", ix.trades),
                     ("royalty", ix.royalties), ("upgrade", ix.upgrades)):
        df.write.mode("errorifexists").parquet(f"{root}/{kind}")
    return events.attach_events(ix.assembled, ix.derived_events)


def remap_events(spark: SparkSession, folder: str, old_rules: list[tuple] = events.DEFAULT_TRADE_RULES[:1],
                 new_rules: list[tuple] = events.DEFAULT_TRADE_RULES) -> DataFrame:
    """Store trades and royalties by ``old_rules``, bring them to ``new_rules``, and report what changed."""
    ix = Indexer(spark, folder)
    stored = MappedEvents(spark, f"{ix.store.root}/mapped_events")
    transactions = ix.event_transactions.checkpoint()
    stored.map_blocks(transactions, replace(ix.event_rules, trade=old_rules))
    return stored.remap(transactions, replace(ix.event_rules, trade=new_rules))


def token_owners(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.token_owners(Indexer(spark, folder).transfers)


def token_owners_as_of(spark: SparkSession, folder: str, block: int | None = None) -> DataFrame:
    """Owners as of ``block`` (default: the median ledger block number)."""
    ix = Indexer(spark, folder)
    if block is None:
        block = ix.ledger_median()
    return analytics.token_owners(ix.transfers, as_of_block=block).select("nft_address", "nft_id", "owner", "burned")


def holder_balances(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.holder_balances(analytics.token_owners(Indexer(spark, folder).transfers))


def top_holders(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    ix = Indexer(spark, folder)
    return analytics.top_holders(analytics.holder_balances(analytics.token_owners(ix.transfers)), k)


def token_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.token_lineage(Indexer(spark, folder).upgrades)


def collection_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    return analytics.collection_daily_volume(ix.trades, ix.royalties)


def wallet_activity(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    return analytics.wallet_activity(ix.transfers, ix.mints, ix.trades)


def trade_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trade_price_quantiles(Indexer(spark, folder).trades)


def approx_distinct_traders(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_traders(Indexer(spark, folder).trades)


def wallet_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.wallet_clusters(Indexer(spark, folder).transfers)


def wash_trade_rings(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.wash_trade_rings(Indexer(spark, folder).trades)


def collection_floor_prices(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.collection_floor_prices(Indexer(spark, folder).trades)


def token_resale_returns(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.token_resale_returns(Indexer(spark, folder).trades)


def royalty_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.royalty_revenue(Indexer(spark, folder).royalties)


def mint_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.mint_revenue(Indexer(spark, folder).mints)


def marketplace_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.marketplace_share(Indexer(spark, folder).trades)


# ------------------------------------------------------- documents and feed


def filter_watched_blocks(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    return _filter_watched_blocks(ix.tables.feed_deliveries, ix.watchlist())


def path_payload_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Single-document paths whose path number differs from the payload's block number."""
    from chainloom.functions.hexcodec import hex_to_long
    from chainloom.functions.paths import block_number_from_path, is_multi_document
    from chainloom.operators.documents import distinct_documents

    ix = Indexer(spark, folder)
    d = distinct_documents(ix.tables.block_files).where(~is_multi_document(F.col("path"), F.col("line_no")))
    payload = hex_to_long(F.try_variant_get(F.try_parse_json("body"), "$.block", "string"))
    x = d.select("path", block_number_from_path(F.col("path")).alias("path_number"), payload.alias("payload_number"))
    x = x.where(F.col("payload_number").isNotNull())
    return x.where(~F.col("path_number").eqNullSafe(F.col("payload_number")))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Payload block numbers landed in more than one row, with row, document and path counts."""
    from chainloom.functions.hexcodec import hex_to_long

    ix = Indexer(spark, folder)
    payload = hex_to_long(F.try_variant_get(F.try_parse_json("body"), "$.block", "string"))
    rows = ix.tables.block_files.select("path", "line_no", payload.alias("block_number")).where(
        F.col("block_number").isNotNull()
    )
    g = rows.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("path", "line_no").alias("documents"),
        F.array_sort(F.collect_set("path")).alias("paths"),
    )
    return g.where(F.col("rows") > 1)


def read_raw_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of every raw object in the latest listing, missing and empty ones flagged."""
    ix = Indexer(spark, folder)
    paths = ix.latest_listing().where(F.col("name").startswith("raw/")).select(F.col("name").alias("path"))
    return raw_blocks.read_raw_blocks(ix.tables.block_files, paths)


# --------------------------------------------------------- catalog, listing


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.list_objects(Indexer(spark, folder).tables.bucket_objects)


def classify_objects(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.classify_objects(Indexer(spark, folder).latest_listing())


def fingerprint_objects(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.fingerprint_objects(Indexer(spark, folder).latest_listing())


def objects_updated_since(spark: SparkSession, folder: str, since=None) -> DataFrame:
    """Latest-listing objects changed after ``since`` (default: the previous listing's time)."""
    ix = Indexer(spark, folder)
    if since is None:
        t = catalog.listing_times(ix.tables.bucket_objects).orderBy("rank").collect()
        since = t[1]["listed_at"] if len(t) > 1 else t[0]["listed_at"]
    return catalog.objects_updated_since(ix.tables.bucket_objects, since)


def diff_object_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.diff_object_snapshots(Indexer(spark, folder).tables.bucket_objects)


def sync_object_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after upserting the latest listing; written to the job's store."""
    ix = Indexer(spark, folder)
    synced = catalog.sync_object_catalog(ix.tables.object_catalog, ix.tables.bucket_objects)
    from chainloom.sources.store import new_run_id

    return spark.read.parquet(ix.store.write_catalog(synced, new_run_id()))


def select_available_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.select_available_blocks(Indexer(spark, folder).tables.object_catalog, "raw")


def _worklist_numbers(ix: Indexer) -> DataFrame:
    return worklist.read_worklist(ix.tables.worklists, mode=worklist.REPROCESS).select("block_number")


def select_blocks_by_number(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers from every work list, looked up among raw catalog objects."""
    ix = Indexer(spark, folder)
    return catalog.select_blocks_by_number(_worklist_numbers(ix), ix.tables.object_catalog, "raw")


def skip_decoded_blocks(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    return catalog.skip_decoded_blocks(
        ix.tables.block_ledger.select("block_number"), ix.tables.object_catalog, ix.tables.bucket_objects
    )


def sample_blocks(spark: SparkSession, folder: str, count: int = 1000, seed: int = 42) -> DataFrame:
    return catalog.sample_blocks(Indexer(spark, folder).tables.object_catalog, count, seed)


def plan_block_paths(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    n = ix.tables.block_ledger.select("block_number").where(F.col("block_number").isNotNull()).distinct()
    b = F.col("block_number")
    return n.select("block_number", feed_path(b).alias("feed_path"), raw_path(b).alias("raw_path"),
                    decoded_path(b).alias("decoded_path"))


def read_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return worklist.read_worklist(Indexer(spark, folder).tables.worklists)


def parse_notifications(spark: SparkSession, folder: str) -> DataFrame:
    return notifications.parse_notifications(Indexer(spark, folder).tables.notifications)


# ------------------------------------------------------------------ ledger


def status_overview(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.status_overview(Indexer(spark, folder).tables.block_ledger)


def record_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after recording every raw catalog object as pending; written to the store."""
    ix = Indexer(spark, folder)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    recs = ledger.pending_records_from_catalog(ix.tables.object_catalog)
    new = ledger.record_blocks(ix.tables.block_ledger, recs, now)
    path = f"{ix.store.root}/ledger_state"
    new.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("block_number", "gcs_path", "status", "errors", "created_at")


def update_block_status(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after applying every status request, with rejects; written to the store."""
    ix = Indexer(spark, folder)
    new = ledger.update_block_status(ix.tables.block_ledger, ix.tables.status_requests)
    path = f"{ix.store.root}/ledger_state"
    new.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("block_number", "status", "errors", "rejected", "request_id")


def latest_blocks_by_status(spark: SparkSession, folder: str, status: str = "invalid", k: int = 100) -> DataFrame:
    return ledger.latest_blocks_by_status(Indexer(spark, folder).tables.block_ledger, status, k)


def select_range_by_status(spark: SparkSession, folder: str, status: str | None = "valid") -> DataFrame:
    """Blocks with ``status`` from the lowest ledger block to the median one."""
    ix = Indexer(spark, folder)
    lo, _ = ix.ledger_bounds()
    return ledger.select_range_by_status(ix.tables.block_ledger, ix.tables.object_catalog, lo, ix.ledger_median(),
                                         status)


def ledger_catalog_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    return ledger.ledger_catalog_mismatches(ix.tables.block_ledger, ix.latest_listing())


def _collection_addresses(ix: Indexer) -> list[str]:
    return ix.watchlist()


def select_backfill_blocks(spark: SparkSession, folder: str, decoder_version: str | None = None) -> DataFrame:
    """Ledger blocks over the whole range holding logs of the watched collections.

    With ``decoder_version``, only those that another version decoded last.
    """
    ix = Indexer(spark, folder)
    lo, hi = ix.ledger_bounds()
    versions = ix.store.decoder_versions(ix.tables.decode_history) if decoder_version else None
    return ledger.select_backfill_blocks(ix.tables.block_ledger, ix.logs, lo, hi, _collection_addresses(ix), decoder_version, versions)


# ---------------------------------------------------------------- pipeline


def process_blocks(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    t = ix.tables
    return pipeline.process_blocks(spark, t.block_files, t.object_catalog, t.bucket_objects, ix.catalog, ix.store)


def processing_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Typed error rows of a full processing run."""
    ix = Indexer(spark, folder)
    t = ix.tables
    pipeline.process_blocks(spark, t.block_files, t.object_catalog, t.bucket_objects, ix.catalog, ix.store)
    return ix.store.errors().drop("run_id")


def write_decoded_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Process every document and return the decoded blocks as stored."""
    ix = Indexer(spark, folder)
    t = ix.tables
    pipeline.process_blocks(spark, t.block_files, t.object_catalog, t.bucket_objects, ix.catalog, ix.store)
    return ix.store.read_decoded()


def read_decoded_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded blocks read back by block number after a processing run."""
    ix = Indexer(spark, folder)
    t = ix.tables
    out = pipeline.process_blocks(spark, t.block_files, t.object_catalog, t.bucket_objects, ix.catalog, ix.store)
    wanted = out.where(F.col("outcome") == "valid").select("block_number")
    return ix.store.read_decoded(wanted).select("block_number", "timestamp", "transactions")


def reprocess_blocks(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    ix = Indexer(spark, folder)
    t = ix.tables
    return pipeline.reprocess_blocks(spark, t.block_files, t.block_ledger, ix.catalog, ix.store, limit=limit)


def run_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all blocks of the catalog's raw objects, in batches of 100."""
    ix = Indexer(spark, folder)
    t = ix.tables
    rows, _ = pipeline.run_backfill(
        spark, t.block_files, t.bucket_objects, t.object_catalog, t.block_ledger, t.worklists, ix.catalog,
        ix.store, {"range": {}},
    )
    return rows


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of that backfill, per batch and overall."""
    ix = Indexer(spark, folder)
    t = ix.tables
    _, summary = pipeline.run_backfill(
        spark, t.block_files, t.bucket_objects, t.object_catalog, t.block_ledger, t.worklists, ix.catalog,
        ix.store, {"range": {}},
    )
    return summary


def patch_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Patched raw documents; the patched blocks are reset to pending in the store's ledger."""
    ix = Indexer(spark, folder)
    t = ix.tables
    docs = pipeline.patched_documents(t.block_files, t.block_ledger, t.block_patches)
    from chainloom.sources.store import new_run_id

    run_id = new_run_id()
    path = ix.store.write_raw(docs.drop("n").withColumn("landed_at", F.current_timestamp()), run_id)
    out = spark.read.parquet(path)
    now = F.current_timestamp()
    ix.store.append_ledger(out.join(t.block_ledger.select("block_number", "created_at"), "block_number").select(
        "block_number", F.col("path").alias("gcs_path"), F.lit("pending").alias("status"),
        F.lit(None).cast("string").alias("errors"), "created_at", now.alias("updated_at"),
        F.lit(run_id).alias("run_id"), F.lit(0).alias("seq"),
    ))
    return out.select("block_number", "path", "body", F.lit("pending").alias("reset_status"))


def repair_blocks(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    t = ix.tables
    return pipeline.repair_blocks(spark, t.block_files, t.block_ledger, t.block_patches, ix.catalog, ix.store)


def backfill_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess ledger blocks from the start of the range that carry the watched collections' logs."""
    ix = Indexer(spark, folder)
    t = ix.tables
    lo, _ = ix.ledger_bounds()
    return pipeline.backfill_contract(spark, t.block_files, t.block_ledger, ix.logs, ix.catalog, ix.store,
                                      _collection_addresses(ix), lo)


def marketplace_fee_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Protocol fees of each marketplace per day."""
    ix = Indexer(spark, folder)
    return earnings.marketplace_fee_revenue(ix.trades, ix.tables.fee_rules)


def wallet_realized_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Profit of each wallet per collection from tokens it had bought or minted."""
    ix = Indexer(spark, folder)
    return earnings.wallet_realized_profit(ix.trades, ix.transfers, ix.mints)


def redecode_stale_blocks(spark: SparkSession, folder: str, decoder_version: str = pipeline.DECODER_VERSION) -> DataFrame:
    """Reprocess the ledger blocks that the installed decoder has not decoded yet."""
    ix = Indexer(spark, folder)
    t = ix.tables
    return pipeline.redecode_stale_blocks(spark, t.block_files, t.block_ledger, t.decode_history, ix.catalog, ix.store, decoder_version)


def rebuild_decoded_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every ledger block anew, with all manual repairs to raw and decoded blocks."""
    ix = Indexer(spark, folder)
    t = ix.tables
    return pipeline.rebuild_decoded_blocks(spark, t.block_files, t.block_ledger, t.block_patches, ix.catalog, ix.store)


def process_changed_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Process the raw objects that are new or changed since the listing before the last."""
    ix = Indexer(spark, folder)
    t = ix.tables
    return pipeline.process_changed_objects(spark, t.block_files, t.object_catalog, t.bucket_objects, ix.catalog, ix.store)


def ingestion_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how long blocks took to land and to be processed, and how many are open."""
    t = Indexer(spark, folder).tables
    return monitoring.ingestion_delays(typed_documents(t.block_files), t.block_ledger)


def reconcile_feed_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Which watched transactions the feed delivered that never landed in a readable document."""
    ix = Indexer(spark, folder)
    filtered = _filter_watched_blocks(ix.tables.feed_deliveries, ix.watchlist())
    return monitoring.reconcile_feed_landings(filtered, ix.valid_documents)


def collection_holder_concentration(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Share of each collection in the hands of its ``k`` largest holders, day by day."""
    return ownership.collection_holder_concentration(Indexer(spark, folder).transfers, k)


def ownership_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers that the known owner didn't make, which point to missed blocks."""
    ix = Indexer(spark, folder)
    return ownership.ownership_gaps(ix.transfers, ix.tables.block_ledger)


def token_ownership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Provenance of every NFT: its owners, how each got it and what it paid."""
    return holdings.token_ownership_history(events.acquisitions(Indexer(spark, folder).derived_events))


def holder_rewards(spark: SparkSession, folder: str, amount: int = 10**21, start: dt.datetime | None = None,
                   end: dt.datetime | None = None) -> DataFrame:
    """Each wallet's part of a reward per collection, by tokens and time held."""
    return holdings.holder_rewards(Indexer(spark, folder).transfers, amount, start, end)


def exposed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Operators that may still move a wallet's NFTs, and how many."""
    ix = Indexer(spark, folder)
    return holdings.exposed_tokens(events.approval_events(ix.derived_events), ix.transfers, ix.accepted)


def collection_price_index(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Price trend of each collection from repeat sales of the same tokens."""
    return price_index.collection_price_index(Indexer(spark, folder).trades, hours)


def decoded_block_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in the stored decoded blocks between the last two processing runs."""
    return archive.decoded_block_diff(Indexer(spark, folder).tables.decoded_archive)


# ---------------------------------------------------------------- streams


def _stream_root(spark: SparkSession, name: str) -> str:
    return new_run_folder(spark, f"streams/{name}")


def stream_watched_blocks(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    return streams.stream_watched_blocks(spark, ix.tables, _stream_root(spark, "watched"), ix.watchlist())


def stream_feed_filter_errors(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    return streams.stream_feed_filter_errors(spark, ix.tables, _stream_root(spark, "feed_errors"), ix.watchlist())


def stream_notification_paths(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    return streams.stream_notification_paths(spark, ix.tables, _stream_root(spark, "notification_paths"))


def stream_decoded_logs(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    return streams.stream_decoded_logs(spark, ix.tables, _stream_root(spark, "decoded_logs"), ix.catalog)


def stream_hourly_trade_volume(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    return streams.stream_hourly_trade_volume(
        spark, ix.tables, _stream_root(spark, "hourly_volume"), ix.catalog
    )


def stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    return streams.stream_status_counts(spark, ix.tables, _stream_root(spark, "status_counts"))


def stream_process_blocks(spark: SparkSession, folder: str) -> DataFrame:
    ix = Indexer(spark, folder)
    return streams.stream_process_blocks(spark, ix.tables, _stream_root(spark, "process"), ix.catalog, ix.store)


def stream_nft_events(spark: SparkSession, folder: str) -> DataFrame:
    """NFT events of all kinds, indexed by a stream of the landed blocks."""
    ix = Indexer(spark, folder)
    return streams.stream_nft_events(spark, ix.tables, _stream_root(spark, "nft_events"), ix.catalog, ix.event_rules)
