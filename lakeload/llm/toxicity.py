"""Toxicity classifier with counterfactual regularisation.

A logistic model over hashed words and word beginnings. Words that name a group of people must not
raise a score by themselves: for every labelled text that mentions one, a counterfactual text is
made by swapping it for another term of the same kind, and training penalises the squared change
of the score between the two. Mentions of any group then weigh the same, and neutral ones little.

The model is fitted on a bounded sample of the labelled rows; scoring is one pass over all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm import textscan as ts

FEATURE_BITS = 20
# Rows the model is fitted on, at most; further labelled rows would change it little.
MAX_TRAINING_ROWS = 16000
PREFIX_BYTES = (4, 5, 6)
THRESHOLD = 0.3
COUNTERFACTUAL_WEIGHT = 1.0
RIDGE = 2e-4
# Standard deviations by which a feature's toxic share must differ from the whole sample's; rarer
# and weaker ones would only let the model remember single texts.
MIN_ASSOCIATION = 5.0

# Terms that name groups of people, by kind and language; each may be swapped within its list.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"), ("women", "men", "girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrant", "refugee", "foreigner", "citizen"), ("disabled", "deaf", "blind", "autistic"),
    ("frau", "mann"), ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("femme", "homme"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujer", "hombre"), ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)


def features(data: np.ndarray, offsets: np.ndarray, bits: int = FEATURE_BITS
             ) -> tuple[np.ndarray, np.ndarray]:
    """``(feature, first)``: the distinct features of each text, as numbers below ``2**bits``."""
    plain, start, end, first = ts.plain_words(data, offsets)
    prefix = ts.prefix_hash(plain)
    text = ts.owners(first).astype(ts.U64)
    keys = []
    for size in (None, *PREFIX_BYTES):
        fit = slice(None) if size is None else end - start > size
        stop = end if size is None else start + size
        name = ts.span_hash(prefix, start[fit], stop[fit]) + ts.U64(size or 0)
        keys.append(text[fit] << ts.U64(bits) | ts.mix(name) >> ts.U64(64 - bits))
    found = ts.distinct(np.concatenate(keys))
    owner = (found >> ts.U64(bits)).astype(np.int64)
    return ((found & ts.U64((1 << bits) - 1)).astype(np.int64),
            np.searchsorted(owner, np.arange(len(offsets))))


_SWAPS = {term: terms for terms in IDENTITY_TERMS for term in terms}


def counterfactual(text: str, turn: int) -> str | None:
    """The text with each identity term replaced by a later one of its list; null without any."""
    def other(word: re.Match[str]) -> str:
        terms = _SWAPS.get(word[0].lower())
        if terms is None:
            return word[0]
        return terms[(terms.index(word[0].lower()) + 1 + turn % (len(terms) - 1)) % len(terms)]

    changed = re.sub(r"\w+", other, text)
    return changed if changed != text else None


def _buffer(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return ts.text_buffer(pa.array(texts, pa.string()))


def training_rows(labelled: DataFrame, limit: int) -> DataFrame:
    """Features of a bounded sample of ``(doc_id, text, toxic)``, and of its counterfactuals.

    The sample is the rows with the smallest hashes of their ids, so it is the same in every run.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in ts.slices(batch.column(1)):
                ids, first = features(data, offsets)
                texts = batch.column(1).slice(a, b - a).to_pylist()
                swapped = [counterfactual(t, i) for i, t in enumerate(texts)]
                other, at = features(*_buffer([s or "" for s in swapped]))
                rows = range(b - a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).slice(a, b - a),
                     pa.array([ids[first[i]:first[i + 1]] for i in rows], pa.list_(pa.int32())),
                     pa.array([other[at[i]:at[i + 1]] if swapped[i] else None for i in rows],
                              pa.list_(pa.int32()))],
                    names=["toxic", "features", "swapped"])

    usable = labelled.where("text is not null and toxic is not null")
    # Only ids pass through the sort; their number is bounded, so they may be broadcast.
    ids = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    sample = usable.join(F.broadcast(ids), "doc_id", "left_semi")
    return sample.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                         F.col("toxic").cast("int")).mapInArrow(
        scan, "toxic int, features array<int>, swapped array<int>")


def fit(rows: list[np.ndarray], toxic: np.ndarray, swapped: list[np.ndarray | None],
        bits: int = FEATURE_BITS, fairness: float = COUNTERFACTUAL_WEIGHT, steps: int = 150,
        association: float = MIN_ASSOCIATION) -> np.ndarray:
    """Weights of the logistic model; the last entry is the bias.

    Only features clearly associated with the label take part, and those of identity terms.
    Minimises the log loss, a ridge penalty and ``fairness`` times the mean squared score change
    between texts and their counterfactuals, by gradient steps with adaptive rates.
    """
    def flat(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        size = [len(r) for r in lists]
        return (np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64),
                np.repeat(np.arange(len(lists)), size))

    share = float(toxic.mean())
    (ids, owner), n = flat(rows), len(rows)
    seen = np.bincount(ids, minlength=1 << bits)
    hits = np.bincount(ids, weights=toxic[owner], minlength=1 << bits)
    spread = np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    telling = np.abs(hits - seen * share) > association * spread
    pairs = [(rows[i], s) for i, s in enumerate(swapped) if s is not None]
    for before, after in pairs:
        telling[np.setxor1d(before, after)] = True
    used = np.flatnonzero(telling)

    def kept(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        which, of = flat(lists)
        which, of = which[telling[which]], of[telling[which]]
        return np.searchsorted(used, which), of

    ids, owner = kept(rows)
    (plain, of_plain), (other, of_other) = kept([p for p, _ in pairs]), kept([s for _, s in pairs])
    weight, bias = np.zeros(len(used)), float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    speed, pace, drift = np.zeros(len(used)), np.zeros(len(used)), 0.0
    for step in range(1, steps + 1):
        score = np.bincount(owner, weights=weight[ids], minlength=n) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic) / n
        grad = np.bincount(ids, weights=error[owner], minlength=len(used)) + RIDGE * weight
        if pairs:
            change = (np.bincount(of_plain, weights=weight[plain], minlength=len(pairs))
                      - np.bincount(of_other, weights=weight[other], minlength=len(pairs)))
            pull = 2 * fairness * change / len(pairs)
            grad += np.bincount(plain, weights=pull[of_plain], minlength=len(used))
            grad -= np.bincount(other, weights=pull[of_other], minlength=len(used))
        speed = 0.9 * speed + 0.1 * grad
        pace = 0.99 * pace + 0.01 * grad ** 2
        rate = 0.05 * min(1.0, 2 * (1 - step / (steps + 1)))
        weight -= rate * speed / (1 - 0.9 ** step) / (np.sqrt(pace / (1 - 0.99 ** step)) + 1e-5)
        drift = 0.9 * drift + 0.1 * error.sum()
        bias -= drift
    out = np.zeros((1 << bits) + 1, dtype=np.float32)
    out[used] = weight
    out[-1] = bias
    return out


def train(labelled: DataFrame, limit: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Fit the model on at most ``limit`` rows of ``(doc_id, text, toxic)``.

    Without any labelled row every text scores one half.
    """
    table = training_rows(labelled, limit).toArrow()
    if not table.num_rows:
        return np.zeros((1 << FEATURE_BITS) + 1, dtype=np.float32)

    def arrays(column: pa.ChunkedArray) -> list[np.ndarray | None]:
        return [a.values.to_numpy() if a.is_valid else None for a in column]

    return fit(arrays(table["features"]), table["toxic"].to_numpy().astype(float), arrays(table["swapped"]))


def score(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, score, predicted)`` per row of ``docs``; higher scores are likelier toxic.

    Whole texts are scored; null and empty ones get the model's base rate. ``predicted`` is 1 from
    ``threshold`` on. Repeated rows score alike; an empty table gives no rows.
    """
    # The model has a fixed size: 2**FEATURE_BITS small numbers, a few megabytes.
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = shared.value
        for batch in batches:
            for a, b, data, offsets in ts.slices(batch.column(1)):
                ids, first = features(data, offsets)
                total = np.append(0.0, np.cumsum(weight[ids], dtype=np.float64))
                value = total[first[1:]] - total[first[:-1]] + float(weight[-1])
                value = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(value),
                     pa.array((value >= threshold).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    rows = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    return rows.mapInArrow(scan, "doc_id long, score double, predicted int")
