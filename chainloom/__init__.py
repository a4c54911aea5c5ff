"""chainloom: EVM NFT indexing and analytics on Spark DataFrames.

Raw block documents are validated, flattened, paired, decoded against a
registry of contract ABIs and turned into NFT transfer, mint, trade, royalty
and upgrade tables. An object catalog and an append-only status ledger drive
incremental runs, repairs and backfills. The same operators accept batch and
streaming DataFrames.
"""

__all__ = ["session", "tables"]

from pyspark import cloudpickle as _cloudpickle

import chainloom as _self

# Arrow UDFs defined in this package are shipped by value, so executors need
# no installed copy of the package.
_cloudpickle.register_pickle_by_value(_self)
