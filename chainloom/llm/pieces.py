"""SentencePiece encoding by a table of distinct words.

SentencePiece marks each blank with U+2581 and puts one mark before the
text. In a model none of whose pieces has a mark after another character, no
merge crosses from a word into the next mark. The text can then be cut
before each run of marks, and each marked word has the same pieces wherever
it stands. So each distinct marked word of a batch is segmented once, and
its ids are joined back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.llm.text import whole_text

MARK = "▁"
MODEL = "piece_bpe_32k.model"
#: Distinct words a task remembers between batches before it starts afresh.
REMEMBERED = 200_000
#: Texts whose words are in memory at once.
TEXTS = 500

_marked_word = re.compile(f"{MARK}+[^{MARK}]*")


@cache
def _model(path: str) -> sentencepiece.SentencePieceProcessor:
    """The model, which must keep pieces inside marked words."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if any(re.search(f"[^{MARK}]{MARK}", model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError(f"pieces of {path} cross word boundaries")
    return model


def encode_batch(model: sentencepiece.SentencePieceProcessor, texts: list[str], table: dict[str, list[int]]) -> list[list[int]]:
    """The ids of each text; ``table`` holds the marked words seen so far and gets the new ones."""
    cut = [_marked_word.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
    new = list(set(chain.from_iterable(cut)).difference(table))
    table.update(zip(new, model.encode([w[1:] for w in new], num_threads=1), strict=True))  # encode() puts the first mark back
    for word in new:
        if word == MARK:
            table[word] = [model.piece_to_id(MARK)]  # alone, an empty text has no ids
    return [list(chain.from_iterable(map(table.__getitem__, words))) for words in cut]


def pieces(text: Column, model_path: str | None = None) -> Column:
    """A struct of the text's ``ids`` and the text ``decoded`` from them.

    ``model_path`` is read on the executors and defaults to the model in the
    folder that the environment variable TOKENIZER_DIR names there.
    """

    @F.pandas_udf("ids array<int>, decoded string")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
        table: dict[str, list[int]] = {}
        for batch in batches:
            for first in range(0, len(batch), TEXTS):
                if len(table) > REMEMBERED:
                    table.clear()
                ids = encode_batch(model, list(batch[first : first + TEXTS]), table)
                yield pd.DataFrame({"ids": ids, "decoded": model.decode(ids, num_threads=1)})

    return encoded(text)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``ids`` and ``decoded``.

    Null and empty texts have no ids and decode to the empty text. Repeated
    rows are encoded each for itself, an empty table gives an empty result,
    and columns other than ``doc_id`` and ``text`` are not read.
    """
    return docs.select("doc_id", pieces(whole_text(), model_path).alias("p")).select("doc_id", "p.ids", "p.decoded")
