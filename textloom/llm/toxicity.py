"""Toxicity classifier that does not react to who a text is about.

A logistic regression over the words of a text is fitted to labelled texts.
For every labelled text that names a group of people, a counterfactual names
another group of the same kind instead, and the fit is penalised by the square
of the score change between the two. Names of groups therefore gain no weight
of their own, which avoids false alarms on neutral mentions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.tables import map_batches
from textloom.llm.words import ALPHANUMERIC, mix, text_groups, word_hashes

#: Labelled texts the classifier is fitted on, at most about.
SAMPLE = 20_000
BUCKETS = 1 << 18
#: Lengths in bytes of the word beginnings that count as features.
PREFIXES = (5, 7)
#: From this score on, a text is called toxic.
THRESHOLD = 0.3

#: Names of groups of people, by kind. A counterfactual swaps within a kind.
IDENTITIES = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic", "protestant"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "indigenous"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "heterosexual"),
    ("woman", "man"), ("women", "men"), ("girl", "boy"), ("girls", "boys"),
    ("immigrant", "native", "refugee", "foreigner"), ("immigrants", "natives", "refugees"),
    ("deaf", "blind", "disabled"), ("old", "young"),
    ("frau", "mann"), ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("femme", "homme"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujer", "hombre"), ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


def swap_identities(text: str, kinds: tuple[tuple[str, ...], ...] = IDENTITIES) -> str:
    """``text`` with every group named replaced by the next one of its kind."""
    following = {a: b for kind in kinds for a, b in zip(kind, (*kind[1:], kind[0]), strict=True)}
    return re.sub(r"\w+", lambda m: following.get(m[0].lower(), m[0]), text)


def _features(texts: list[str | None]) -> list[np.ndarray]:
    """Distinct buckets of the words and word beginnings of each text.

    Beginnings catch compounds and inflected forms that were never labelled.
    """
    lowered = [None if t is None else t.lower().encode("utf-8", "replace") for t in texts]
    found = []
    for _, _, data, begins in text_groups(lowered):
        words, firsts, ends = word_hashes(data, ALPHANUMERIC)
        kinds = [words]
        for length in PREFIXES:
            start = np.full(len(words), length, dtype=np.uint64)
            for i in range(length):
                at = np.minimum(firsts + i, ends - 1)
                start = start * np.uint64(0x100000001B3) ^ data[at]
            kinds.append(mix(start))
        every = np.stack(kinds, axis=1)
        cuts = np.searchsorted(firsts, begins[1:])
        found += [np.unique(w & np.uint64(BUCKETS - 1)).astype(np.int32)
                  for w in np.split(every, cuts)]
    return found


def _examples(kinds: tuple[tuple[str, ...], ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = re.compile(r"\b(?:" + "|".join(re.escape(w) for kind in kinds for w in kind)
                           + r")\b", re.IGNORECASE) if kinds else None
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            plain = _features(texts)
            other = _features([swap_identities(t, kinds) if named and named.search(t) else None
                               for t in texts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p.tobytes() for p in plain], pa.binary()),
                 pa.array([o.tobytes() if len(o) else None for o in other], pa.binary())],
                ["label", "words", "swapped"])
    return run


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                         penalty: float = 10.0,
                         kinds: tuple[tuple[str, ...], ...] = IDENTITIES,
                         rounds: int = 300) -> ToxicityModel:
    """Fits the classifier to the texts of ``docs`` that ``labels`` marks.

    ``labels`` has doc_id and toxic (0 or 1; other values teach nothing). About
    ``sample`` labels are used, chosen by a hash of the id. ``penalty`` weighs
    the score changes between labelled texts and their counterfactuals. Without
    labels the score is 0.5 for all.
    """
    labels = labels.select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int")
                           .alias("toxic")).filter("toxic in (0, 1)")
    share = min(1.0, sample / max(1, labels.count()))
    # A sample of labels is small enough for every task, whatever their number.
    few = F.broadcast(labels.filter(
        F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 20)) < share * (1 << 20)))
    chosen = docs.select("doc_id", "text").join(
        few, F.col("doc_id") == F.col("labelled_id")).select("toxic", "text")
    rows = map_batches(chosen, _examples(kinds), "label int, words binary, swapped binary")
    table = rows.toArrow()
    labels = np.array(table["label"].to_pylist(), dtype=float)
    plain = [np.frombuffer(x, np.int32) for x in table["words"].to_pylist()]
    other = [None if x is None else np.frombuffer(x, np.int32)
             for x in table["swapped"].to_pylist()]
    return fit(plain, other, labels, penalty, rounds)


def fit(plain: list[np.ndarray], other: list[np.ndarray | None], labels: np.ndarray,
        penalty: float, rounds: int) -> ToxicityModel:
    """Gradient descent (Adam) on log loss plus the counterfactual penalty.

    Only words that fall on the two labels more unevenly than chance explains
    take part, so that the many rare words of clean text cannot learn single
    labels by heart.
    """
    if not len(labels):
        return ToxicityModel(np.zeros(BUCKETS), 0.0)
    rate = labels.mean().clip(1e-3, 1 - 1e-3)
    toxic, seen = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for words, label in zip(plain, labels, strict=True):
        seen[words] += 1
        toxic[words] += label
    chance = np.sqrt(np.maximum(seen, 1) * rate * (1 - rate))
    telling = (seen > 1) & (np.abs(toxic - seen * rate) > 3 * chance)
    kept = [words[telling[words]] for words in plain]
    owner, word = np.repeat(np.arange(len(kept)), [len(k) for k in kept]), np.concatenate(kept)

    # Counterfactual pairs as +1 for each word that goes and -1 for each that comes.
    pairs = [i for i, o in enumerate(other) if o is not None]
    sides = [(n, w[telling[w]], sign) for n, i in enumerate(pairs)
             for w, sign in ((np.setdiff1d(plain[i], other[i]), 1.0),
                             (np.setdiff1d(other[i], plain[i]), -1.0))]
    pair_of = np.repeat([n for n, _, _ in sides], [len(w) for _, w, _ in sides]).astype(int)
    swapped = np.concatenate([np.empty(0, int), *(w for _, w, _ in sides)]).astype(int)
    sign = np.repeat([s for _, _, s in sides], [len(w) for _, w, _ in sides])

    weights = np.append(np.zeros(BUCKETS), np.log(rate / (1 - rate)))
    mean, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for number in range(1, rounds + 1):
        scores = weights[-1] + np.bincount(owner, weights[word], len(plain))
        error = (1 / (1 + np.exp(-scores)) - labels) / len(plain)
        slope = np.append(np.bincount(word, error[owner], BUCKETS), error.sum())
        slope[:-1] += 1e-5 * weights[:-1]
        if pairs:
            change = np.bincount(pair_of, sign * weights[swapped], len(pairs))
            slope[:-1] += np.bincount(swapped, 2 * penalty / len(pairs) * sign * change[pair_of],
                                      BUCKETS)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        weights -= 0.03 * (mean / (1 - 0.9 ** number)) / (
            np.sqrt(square / (1 - 0.99 ** number)) + 1e-8)
    return ToxicityModel(weights[:-1].copy(), float(weights[-1]))


def _scorer(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            logits = [known.bias + known.weights[words].sum()
                      for words in _features(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array(1 / (1 + np.exp(-np.clip(np.array(logits, dtype=float), -500, 500))))],
                ["doc_id", "score"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel,
                   threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: how likely its whole text is toxic.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text gets the score of a text without words. An empty table gives an empty
    result.

    Columns: doc_id, score (0 to 1), predicted (1 from ``threshold`` on, else 0).
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    scored = map_batches(docs.select("doc_id", "text"), _scorer(held), "doc_id long, score double")
    return scored.select("*", (F.col("score") >= threshold).cast("int").alias("predicted"))
