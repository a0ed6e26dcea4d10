"""Score texts for quality with a factorisation machine.

Every text becomes a sparse vector of its hashed words and some numbers about its form.
The machine adds a weight for each entry and, through a few hidden factors, one for each
pair of entries. The pairs cost no more than the entries do: for each factor, half the
difference between the squared sum and the sum of squares is the sum over all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.labelled_sample import labelled_sample
from newsloom.llm.words import counts_between, find_lines, find_words, repeated_words, text_chunks

WORD_BITS = 16
FACTORS = 8
N_FORM = 11
_CLASSES = {
    name: np.isin(np.arange(256), list(chars))
    for name, chars in {
        "upper": bytes(range(65, 91)), "letter": bytes([*range(65, 91), *range(97, 123)]), "digit": b"0123456789",
        "symbol": b"#*$%&|<>", "bang": b"!", "stop": b".,;:?",
    }.items()
}


@dataclass
class QualityModel:
    """Bias, weight and factors of each entry, and the scaling of the form numbers."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray


def text_entries(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed words of each row, end to end, their offsets, and the form numbers."""
    words, n = find_words(data, offsets, lower=True), len(offsets) - 1
    keys = np.unique(words.row.astype(np.int64) << WORD_BITS | (words.hashes() >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    ends = np.searchsorted(keys, np.arange(n + 1, dtype=np.int64) << WORD_BITS)
    lines, repeated = find_lines(words), repeated_words(words, 5)
    count = {k: counts_between(mask[data], offsets[:-1], offsets[1:]) for k, mask in _CLASSES.items()}
    total, letters, n_lines = np.maximum(words.per_row, 1), np.maximum(count["letter"], 1), np.bincount(lines.row, minlength=n)
    form = np.stack(
        [
            np.log1p(words.per_row), np.log1p(n_lines), count["upper"] / letters,
            *(np.minimum(count[k] / total, 2) for k in ("symbol", "bang", "digit", "stop")),
            np.minimum(np.diff(offsets) / total / 10, 3), np.diff(ends) / total,
            np.bincount(lines.row[lines.seen], minlength=n) / np.maximum(n_lines, 1),
            np.bincount(words.row[repeated], minlength=n) / total,
        ],
        axis=1,
    )
    return keys & ((1 << WORD_BITS) - 1), ends, form


def _row_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(ends) - 1, *values.shape[1:]))
    full = np.flatnonzero(np.diff(ends))
    if len(full):
        sums[full] = np.add.reduceat(values, ends[full], axis=0)
    return sums


def machine_scores(model: QualityModel, words: np.ndarray, ends: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Raw score of each row, and its sum over entries for each factor."""
    x = (form - model.mean) / model.scale
    size = 1 / np.sqrt(np.maximum(np.diff(ends), 1))
    v, u = model.factors[words], model.factors[-N_FORM:]
    sums = _row_sums(v, ends) * size[:, None] + x @ u
    squares = _row_sums(np.square(v).sum(1), ends) * size**2 + np.square(x) @ np.square(u).sum(1)
    line = _row_sums(model.weights[words], ends) * size + x @ model.weights[-N_FORM:]
    return model.bias + line + 0.5 * (np.square(sums).sum(1) - squares), sums


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    rows_per_label: int = 3000, epochs: int = 12,
) -> QualityModel | None:
    """Fit on at most ``rows_per_label`` texts of each label; None without texts of both.

    Tasks turn the sampled texts into entries, so the driver holds only those.
    """

    def entries(batches):
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(0)):
                words, ends, form = text_entries(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1).slice(first, end - first),
                        pa.array([words[a:b].astype(np.uint16).tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                        pa.array([f.tobytes() for f in form], pa.binary()),
                    ],
                    ["label", "words", "form"],
                )

    sample = labelled_sample(docs, labels, id_col, text_col, label_col, rows_per_label)
    rows = sorted(sample.mapInArrow(entries, "label int, words binary, form binary").collect())
    y = np.array([r[0] for r in rows], float)
    if len(set(y)) < 2:
        return None
    words = [np.frombuffer(r[1], np.uint16).astype(np.int64) for r in rows]
    form = np.array([np.frombuffer(r[2]) for r in rows])
    return _fit(words, form, y, epochs)


def _fit(words: list[np.ndarray], form: np.ndarray, y: np.ndarray, epochs: int, batch: int = 200) -> QualityModel:
    """Lower the logistic loss by small batches, each entry with a step size of its own."""
    rng, n = np.random.default_rng(7), (1 << WORD_BITS) + N_FORM
    model = QualityModel(0.0, np.zeros(n), rng.normal(0, 0.01, (n, FACTORS)), form.mean(0), form.std(0) + 1e-3)
    seen_w, seen_v = np.full(n, 1e-2), np.full((n, FACTORS), 1e-2)
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for a in range(0, len(y), batch):
            rows = order[a : a + batch]
            own = [words[i] for i in rows]
            ends = np.concatenate([[0], np.cumsum([len(w) for w in own])])
            flat, x = np.concatenate(own), (form[rows] - model.mean) / model.scale
            score, sums = machine_scores(model, flat, ends, form[rows])
            miss = balance[rows] * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y[rows]) / len(rows)
            size = 1 / np.sqrt(np.maximum(np.diff(ends), 1))
            owner = np.repeat(np.arange(len(rows)), np.diff(ends))
            slope_w, slope_v = 1e-5 * model.weights, 1e-5 * model.factors
            slope_w += np.bincount(flat, (miss * size)[owner], n)
            pull = (miss * size)[owner][:, None] * (sums[owner] - model.factors[flat] * size[owner][:, None])
            for f in range(FACTORS):
                slope_v[:, f] += np.bincount(flat, pull[:, f], n)
            slope_w[-N_FORM:] += miss @ x
            slope_v[-N_FORM:] += x.T @ (miss[:, None] * sums) - (miss @ np.square(x))[:, None] * model.factors[-N_FORM:]
            seen_w += slope_w**2
            seen_v += slope_v**2
            model.weights -= 0.1 * slope_w / np.sqrt(seen_w)
            model.factors -= 0.02 * slope_v / np.sqrt(seen_v)
            model.bias -= 0.5 * miss.sum()
    return model


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row: 0 to 1, higher for texts like those labelled 1.

    Only the text counts. A null text scores as an empty one; without a model every text
    scores 0.5. Repeated rows score alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                raw = machine_scores(shared.value, *text_entries(data, offsets))[0] if shared.value is not None else np.zeros(end - first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))], ["id", "score"]
                )

    return docs.select(id_col, text_col).mapInArrow(score, f"{id_col} {docs.schema[id_col].dataType.simpleString()}, score double")


def in_held_out_fold(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row belongs to the fold that is never learnt from; a null id does not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))
