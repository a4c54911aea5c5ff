"""Language identification of whole texts and of the spans of mixed ones.

A word's script narrows the languages it can belong to. Each word gets a
score per language from the character trigrams of labelled texts. Viterbi
then finds the most likely language of every word, where each change of
language costs a fixed penalty, so that a lone odd word stays in its
surroundings. Runs of words of one language are the text's spans.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.text import whole_text

#: About so many labelled texts of each language are learned from.
TEXTS_PER_LANGUAGE = 1500
#: Log-likelihood that a change of language must gain.
PENALTY = 12.0
#: Characters of text whose words are in memory at once.
BATCH_CHARACTERS = 6_000_000
UNKNOWN = "und"

# First code points of scripts: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic scripts, Thai and
# its neighbours, Georgian and Ethiopic, further Latin and Greek, Kana, Han, Hangul, then presentation forms.
SCRIPTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1E00, 0x3040, 0x3400, 0xAC00, 0xD7B0])

#: Letters with the signs that some scripts write on them; figures such as ½ are no letters.
_word = regex.compile(r"\p{L}[\p{L}\p{M}]*")


class Model(NamedTuple):
    """``scores[grams[g]]`` holds the log-probabilities of a trigram, the last row those of unseen ones."""

    languages: list[str]
    grams: dict[str, int]
    scores: np.ndarray
    scripts: np.ndarray  # for each script and language, 0 or the penalty of a language that does not use it


def _trigrams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + 3] for i in range(len(word))]


def _script(word: str) -> int:
    return int(np.searchsorted(SCRIPTS, ord(word[0]), "right")) - 1


def learn(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """A model of the texts' languages, from columns ``text`` and ``lang``; rows with a null in either are skipped.

    Copies of a text count once. Languages with more than
    ``texts_per_language`` texts are sampled by the texts' hashes down to
    about that number, which bounds the model.
    """
    rows = labelled.select("text", "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not sizes:
        return Model([], {}, np.zeros((1, 0), np.float32), np.zeros((len(SCRIPTS), 0), np.float32))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000).distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang").text:
                seen: Counter = Counter()
                for word, n in Counter(w for t in texts for w in _word.findall(t.lower())).items():
                    seen[f"{_script(word)}"] += n  # a script's number is no trigram
                    for gram in _trigrams(word):
                        seen[gram] += n
                yield pd.DataFrame({"lang": lang, "gram": list(seen), "n": list(seen.values())})

    counted = sample.mapInPandas(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    table = counted.pivot_table(index="gram", columns="lang", values="n", fill_value=0).reindex(columns=languages, fill_value=0).sort_index()
    number = table.index.str.fullmatch("[0-9]+")
    words = table[number].rename(index=int).reindex(range(len(SCRIPTS)), fill_value=0).to_numpy(float)
    used = words >= 0.01 * np.maximum(words.sum(axis=0), 1)
    used |= ~used.any(axis=1, keepdims=True)  # a script that no language uses excludes none
    grams = np.vstack([table[~number].to_numpy(float), np.zeros(len(languages))]) + 0.5
    return Model(languages, {g: i for i, g in enumerate(table.index[~number])}, np.log(grams / grams.sum(axis=0)).astype(np.float32), np.where(used, 0, -1000).astype(np.float32))


def word_scores(model: Model, words: list[str]) -> np.ndarray:
    grams = [_trigrams(w) for w in words]
    unseen = len(model.grams)
    rows = np.fromiter((model.grams.get(g, unseen) for word in grams for g in word), np.int64)
    first = np.cumsum([0, *map(len, grams[:-1])])
    return np.add.reduceat(model.scores[rows], first) + model.scripts[[_script(w) for w in words]]


def best_languages(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The most likely language of every word, for texts that lie one after the other in ``scores``.

    All texts advance by one word together, the longest first, so each step
    is a few array operations over the texts that still have words.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    going = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    state = np.zeros((len(lengths), scores.shape[1]), np.float32)
    changed, best = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
    for step, k in enumerate(going):
        at, before = first[:k] + step, state[:k]
        best[at] = top = before.argmax(axis=1)
        other = (before[np.arange(k), top] - penalty)[:, None]
        changed[at] = other > before
        state[:k] = np.maximum(before, other) + scores[at]
    language, now = np.zeros(len(scores), np.int16), state.argmax(axis=1)
    for step in range(len(going) - 1, -1, -1):
        k = going[step]
        at = first[:k] + step
        language[at] = now[:k]
        now[:k] = np.where(changed[at, now[:k]], best[at], now[:k])
    return language


def _label(model: Model, texts: list[str], penalty: float) -> list[tuple]:
    """(language, score, spans) of each text."""
    index: dict[str, int] = {}
    codes = [[index.setdefault(w, len(index)) for w in _word.findall(t.lower())] for t in texts]
    lengths = np.array([len(c) for c in codes])
    if not index or not model.languages:
        return [(UNKNOWN, 0.0, [])] * len(texts)
    word = np.concatenate([np.array(c, np.int64) for c in codes])
    language = best_languages(word_scores(model, list(index))[word], lengths, penalty)
    letters = np.array([len(w) for w in index])[word]
    out, at = [], 0
    for text, n in zip(texts, lengths, strict=True):
        own, weight = language[at : at + n], letters[at : at + n]
        at += n
        if not n:
            out.append((UNKNOWN, 0.0, []))
            continue
        held = np.bincount(own, weight, len(model.languages))
        change = np.flatnonzero(own[1:] != own[:-1]) + 1
        starts = [0]
        if len(change):  # lowering a letter can lengthen a text, so places come from the text itself
            places = [m.start() for m in _word.finditer(text)]
            starts += [places[min(c, len(places) - 1)] for c in change]
        spans = [{"lang": model.languages[own[c]], "start": s, "end": e} for c, s, e in zip([0, *change], starts, [*starts[1:], len(text)], strict=True)]
        out.append((model.languages[held.argmax()], float(held.max() / held.sum()), spans))
    return out


def identify(docs: DataFrame, model: Model, penalty: float = PENALTY) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` and ``spans`` (lang, start, end).

    ``lang_pred`` is the language of most letters and ``score`` their share.
    Spans cover the text; positions count code points. Texts without a
    letter, null and empty ones included, are ``und`` with score 0 and no
    spans. Repeated rows are labelled each for itself, an empty table gives
    an empty result, and columns other than ``doc_id`` and ``text`` are not read.
    """

    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = batch.str.len().cumsum() // BATCH_CHARACTERS
            rows = [row for _, texts in batch.groupby(part.to_numpy(), sort=False) for row in _label(model, list(texts), penalty)]
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "spans"])

    found = F.pandas_udf(labelled, "lang_pred string, score double, spans array<struct<lang:string,start:int,end:int>>")
    return docs.select("doc_id", found(whole_text()).alias("l")).select("doc_id", "l.*")
