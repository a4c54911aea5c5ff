"""Shared building blocks of the indexer's jobs over one folder of input tables.

``Indexer`` wires the operators together lazily: the registry and signature
catalog from the config table, typed documents from the landed block files,
flat tables, decoded logs and calls, and the NFT event tables. Every job
builds on the same definitions, so each is one Spark plan over the inputs.

The signature catalog is built from the config table and written once per
``Indexer``, so every plan starts from a small table of known size.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.operators import assemble, events
from chainloom.operators.decode import decode_calls, decode_logs
from chainloom.operators.documents import LENIENT, latest_valid_per_block, valid_typed_documents
from chainloom.operators.flatten import flatten_logs, flatten_receipts, flatten_transactions
from chainloom.operators.signatures import build_signature_catalog, resolve_proxy_abis
from chainloom.session import configure, ensure_checkpoint_dir, new_run_folder
from chainloom.sources.registry import accepted_registry, load_contract_registry
from chainloom.sources.store import BlockStore
from chainloom.tables import Tables


class Indexer:
    """Lazily built tables of one indexer deployment.

    ``folder`` holds the input tables as ``NAME.parquet``; ``store_root`` is
    where jobs that write keep their output (default: a fresh folder under
    the session's shared work root).
    """

    def __init__(self, spark: SparkSession, folder: str, store_root: str | None = None):
        self.spark = configure(spark)
        self.tables = Tables(spark, folder)
        self._store_root = store_root

    @cached_property
    def store(self) -> BlockStore:
        return BlockStore(self.spark, self._store_root or new_run_folder(self.spark, "store"))

    # registry and catalog -------------------------------------------------
    @cached_property
    def registry(self) -> DataFrame:
        return load_contract_registry(self.tables.config_files)

    @cached_property
    def accepted(self) -> DataFrame:
        return accepted_registry(self.registry)

    @cached_property
    def abi_entries(self) -> DataFrame:
        return resolve_proxy_abis(self.registry, self.tables.config_files)

    @cached_property
    def catalog(self) -> DataFrame:
        path = new_run_folder(self.spark, "signatures")
        build_signature_catalog(self.abi_entries).coalesce(1).write.parquet(path)
        return self.spark.read.parquet(path)

    # documents -------------------------------------------------------------
    @cached_property
    def valid_documents(self) -> DataFrame:
        """Distinct documents valid under the lenient profile, typed."""
        return valid_typed_documents(self.tables.block_files, LENIENT)

    @cached_property
    def block_documents(self) -> DataFrame:
        """One valid document per payload block: latest landed, then greatest path and line."""
        return latest_valid_per_block(self.tables.block_files)

    @cached_property
    def processed_documents(self) -> DataFrame:
        """Documents that process cleanly, one per payload block."""
        return latest_valid_per_block(self.tables.block_files, processed_only=True)

    # flat tables ------------------------------------------------------------
    @cached_property
    def transactions(self) -> DataFrame:
        return flatten_transactions(self.block_documents)

    @cached_property
    def receipts(self) -> DataFrame:
        return flatten_receipts(self.block_documents)

    @cached_property
    def logs(self) -> DataFrame:
        return flatten_logs(self.block_documents)

    @cached_property
    def decoded_logs(self) -> DataFrame:
        return decode_logs(self.logs, self.catalog)

    @cached_property
    def decoded_calls(self) -> DataFrame:
        return decode_calls(self.transactions, self.catalog)

    @cached_property
    def assembled(self) -> DataFrame:
        return assemble.assemble_transactions(self.block_documents, self.catalog)

    # events -----------------------------------------------------------------
    @cached_property
    def event_rules(self) -> events.EventRules:
        return events.event_rules(self.accepted)

    @cached_property
    def event_transactions(self) -> DataFrame:
        """Per transaction: the decoded logs that can make events."""
        return events.transaction_logs(decode_logs(flatten_logs(self.processed_documents), self.catalog))

    @cached_property
    def derived_events(self) -> DataFrame:
        """Per transaction: its kept logs and the five event arrays.

        Event jobs read it several times, one event table each, so it is
        written once with ``checkpoint()`` to the shared checkpoint folder:
        block documents are parsed and decoded once per job, the copy
        survives lost executors, and it holds no executor memory while later
        jobs run.
        """
        ensure_checkpoint_dir(self.spark)
        return events.derive_events(self.event_transactions, self.event_rules).checkpoint(eager=True)

    @cached_property
    def transfers(self) -> DataFrame:
        return events.transfer_events(self.derived_events)

    @cached_property
    def mints(self) -> DataFrame:
        return events.mint_events(self.derived_events)

    @cached_property
    def trades(self) -> DataFrame:
        return events.trade_events(self.derived_events)

    @cached_property
    def royalties(self) -> DataFrame:
        return events.royalty_events(self.derived_events)

    @cached_property
    def upgrades(self) -> DataFrame:
        return events.upgrade_events(self.derived_events)

    def watchlist(self) -> list[str]:
        from chainloom.operators.feed import watchlist_addresses

        return watchlist_addresses(self.registry)

    def latest_listing(self) -> DataFrame:
        from chainloom.operators.catalog import listing

        return listing(self.tables.bucket_objects)

    def ledger_median(self) -> int:
        """The median ledger block number (discrete; robust to stray numbers)."""
        r = self.tables.block_ledger.agg(
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY block_number)")).first()
        return int(r[0] or 0)

    def ledger_bounds(self) -> tuple[int, int]:
        """The lowest and highest ledger block numbers (a one-row aggregate)."""
        r = self.tables.block_ledger.agg(F.min("block_number"), F.max("block_number")).first()
        return int(r[0] or 0), int(r[1] or 0)
