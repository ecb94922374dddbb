"""Language identification by error-correcting output codes.

Every language gets a codeword, and one binary classifier over hashed
character n-grams predicts each of its bits. A text is given the language
whose codeword fits the predictions best, where each bit counts by how
reliable its classifier is. A few wrong bits therefore do not change the
answer, and a text close to two codewords is flagged as ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.tables import map_batches

#: The answer for a text that is null or has no letter.
UNDETERMINED = "und"
#: Labelled texts per language that the classifiers are fitted on, about.
SAMPLE = 4000
#: Buckets of each n-gram length, and the lengths in bytes.
BUCKETS, LENGTHS = 1 << 15, (2, 3, 4)
#: A second-best language with this share of the best one's likelihood makes a
#: text ambiguous.
AMBIGUOUS = 0.5
#: A best language below this share of the likelihood is a guess.
UNLIKELY = 0.3
#: Characters turned into n-grams at once.
PIECE = 1 << 18

_KEEP = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def code_matrix(classes: int) -> np.ndarray:
    """Codewords of ``classes`` languages as rows of 0 and 1, one column per bit.

    Up to six languages use every way to split them in two. More use columns
    drawn at random, of which each keeps the codewords furthest apart.
    """
    if classes <= 6:
        columns = [c for c in itertools.product((0, 1), repeat=classes) if c[0] and not all(c)]
        return np.array(columns or [(1,) * classes], dtype=np.int8).T
    draw = np.random.default_rng(7)
    wanted = int(np.ceil(10 * np.log2(classes)))
    code = np.empty((classes, 0), dtype=np.int8)
    apart = np.zeros((classes, classes), dtype=int)
    np.fill_diagonal(apart, 1 << 30)
    while code.shape[1] < wanted:
        best = None
        for _ in range(20):
            column = draw.permutation(np.arange(classes) % 2).astype(np.int8)
            distance = apart + (column[:, None] != column)
            merit = (distance.min(), (distance == distance.min()).sum() * -1)
            if best is None or merit > best[0]:
                best = merit, column, distance
        code, apart = np.column_stack([code, best[1]]), best[2]
    return code


def grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the byte n-grams of a text, a piece at a time.

    Letters are lower-cased; everything between two words is one space.
    """
    for start in range(0, len(text), PIECE):
        data = np.frombuffer(f" {text[start:start + PIECE].lower()} ".encode("utf-8", "replace"),
                             np.uint8)
        data = _KEEP[data]
        space = data == 32
        data = data[~(space & np.concatenate([[False], space[:-1]]))].astype(np.uint32)
        found = []
        for i, length in enumerate(LENGTHS):
            if len(data) < length:
                continue
            gram = data[:len(data) - length + 1].copy()
            for j in range(1, length):
                gram |= data[j:len(data) - length + 1 + j] << np.uint32(8 * j)
            gram = gram * np.uint32(2654435761) ^ (gram >> np.uint32(15))
            gram = gram * np.uint32(2246822519) >> np.uint32(17)
            found.append(gram.astype(np.int64) + i * BUCKETS)
        if found:
            yield np.concatenate(found)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Languages, their codewords and the linear classifier of each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    reliance: np.ndarray

    def bits(self, text: str) -> np.ndarray:
        """Log-odds of each bit being 1."""
        total = self.bias.copy()
        for found in grams(text):
            if len(found) > len(self.weights) // 4:
                total += np.bincount(found, minlength=len(self.weights)) @ self.weights
            else:
                total += self.weights[found].sum(axis=0, dtype=np.float64)
        return total

    def decode(self, bits: np.ndarray) -> tuple[str, float, bool]:
        """Language, its share of the likelihood, and whether another is close."""
        signs = self.code * 2.0 - 1.0
        loss = (np.logaddexp(0, -signs * bits) * self.reliance).sum(axis=1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        order = np.argsort(-share, kind="stable")
        close = len(order) > 1 and share[order[1]] >= AMBIGUOUS * share[order[0]]
        return self.languages[order[0]], float(share[order[0]]), bool(close)


def _gram_counts(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held = counts.setdefault(lang, np.zeros(BUCKETS * len(LENGTHS), np.int64))
                for found in grams(text):
                    held += np.bincount(found, minlength=len(held))
        for lang, held in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([held.tobytes()])],
                                             ["lang", "counts"])
    return run


def train_language_model(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fits the bit classifiers on ``lang`` and ``text`` of labelled rows.

    About ``sample`` texts of each language are read, chosen by a hash of the
    text. Rows without language, text or letters teach nothing.
    """
    labelled = labelled.select("lang", "text").filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((1, 1)), np.zeros(1), np.ones(1))
    share = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, min(1.0, sample / sizes[lang]))])
    chosen = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20))
                             < F.try_element_at(share, "lang") * (1 << 20)).repartition(8)
    counts = np.zeros((len(languages), BUCKETS * len(LENGTHS)))
    for row in map_batches(chosen, _gram_counts(languages), "lang string, counts binary"
                           ).toLocalIterator():
        counts[languages.index(row["lang"])] += np.frombuffer(row["counts"], np.int64)
    prior = np.array([sizes[lang] for lang in languages], dtype=float)
    prior /= prior.sum()
    # Each n-gram length covers the text once, so each gets a third of the say.
    rates = counts.reshape(len(languages), len(LENGTHS), BUCKETS) + 0.1
    rates = (rates / rates.sum(axis=2, keepdims=True)).reshape(len(languages), -1)
    code = code_matrix(len(languages))
    weights = np.zeros((rates.shape[1], code.shape[1]), np.float32)
    bias, apart = np.zeros(code.shape[1]), np.ones(code.shape[1])
    for b in range(code.shape[1]):
        ones = code[:, b] == 1
        if ones.all():
            bias[b] = 9.0
            continue
        one, zero = (prior[side] @ rates[side] / prior[side].sum() for side in (ones, ~ones))
        weights[:, b] = np.log(one / zero) / len(LENGTHS)
        bias[b] = np.log(prior[ones].sum() / prior[~ones].sum())
        # A bit is as reliable as the n-gram rates of its two sides differ.
        apart[b] = np.abs(one - zero).sum() / 2 / len(LENGTHS)
    return LanguageModel(languages, code, weights, bias, apart / apart.mean())


def _predictor(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            answers = [known.decode(known.bits(t)) if known.languages and has_letter(t)
                       else (UNDETERMINED, 0.0, False) for t in batch.column(1).to_pylist()]
            columns = list(zip(*answers, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.string()),
                 pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.bool_())],
                ["doc_id", "lang_pred", "score", "ambiguous"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: the language of its whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored. A text that is
    null or has no letter is ``und`` with score 0, and so is every text if the
    model has learned no language. An empty table gives an empty result.

    Columns: doc_id, lang_pred, score (0 to 1), ambiguous.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(docs.select("doc_id", "text"), _predictor(held),
                       "doc_id long, lang_pred string, score double, ambiguous boolean")


def _filter(model, column: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([bool(model.value.languages) and has_letter(t)
                                         and model.value.decode(model.value.bits(t))[1] >= UNLIKELY
                                         for t in batch.column(column).to_pylist()], pa.bool_()))
    return run


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is in a language the model can tell.

    Texts that are null or have no letter go, and those for which even the best
    language takes less than ``UNLIKELY`` of the likelihood. Ambiguous texts
    stay: most are a word or two that exist in several languages.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(docs, _filter(held, docs.columns.index("text")), docs.schema)
