"""Tell texts of content from boilerplate by labelling their lines in sequence.

A linear-chain conditional random field with two states scores each line by its form
(capitals, symbols, repetition, length and so on) and each pair of neighbours by their
states. Viterbi decoding finds the best sequence of a whole text; the text is kept if
enough of its words lie in content lines. Plain counts that need no model come first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsloom.llm.labelled_sample import labelled_sample
from newsloom.llm.words import Lines, Words, counts_between, find_lines, find_words, repeated_words, text_chunks

#: Lines that one labelled text adds to the training sample at most.
TRAINING_LINES = 256
_SEGMENT = 32
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))


@dataclass
class LineModel:
    """Weights of line features by state, and of state pairs; state 1 is content."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray


def line_features(words: Words, lines: Lines, repeated: np.ndarray) -> np.ndarray:
    """One row of numbers for each line, all from its own characters and its text's repeats."""
    data, n = words.data, np.maximum(lines.n_words, 1)
    within = lambda mask: counts_between(mask, lines.starts, lines.ends)
    letters = np.maximum(within(_LETTER[data]), 1)
    last = data[words.ends[lines.first_word + lines.n_words - 1] - 1]
    return np.stack(
        [
            np.log1p(lines.n_words),
            within(_UPPER[data]) / letters,
            np.minimum(within(_SYMBOLS[data]) / n, 2),
            np.minimum(within(data == ord("!")) / n, 2),
            np.minimum(within(_DIGIT[data]) / n, 2),
            np.minimum((lines.ends - lines.starts) / n / 10, 3),
            lines.seen,
            counts_between(repeated, lines.first_word, lines.first_word + lines.n_words) / n,
            np.isin(last, list(b".!?:;")),
        ],
        axis=1,
    ).astype(np.float64)


def fit_line_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows_per_label: int = 1500
) -> LineModel | None:
    """Fit the field on a bounded sample; None without texts of both labels.

    The lines of a text labelled 1 count as content, those of a text labelled 0 as
    boilerplate. The sample is at most ``rows_per_label`` texts of each label with up to
    ``TRAINING_LINES`` lines each.
    """

    def features(batches):
        for batch in batches:
            for first, _, data, offsets in text_chunks(batch.column(0)):
                words = find_words(data, offsets)
                lines = find_lines(words)
                f = line_features(words, lines, repeated_words(words, 5)).astype(np.float32)
                cuts = np.searchsorted(lines.row, np.arange(len(offsets)))
                rows = [f[a : min(b, a + TRAINING_LINES)].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(rows)), pa.array(rows, pa.binary())], ["label", "lines"])

    sample = labelled_sample(docs, labels, id_col, text_col, label_col, rows_per_label)
    segments, states = [], []
    for label, lines in sorted(sample.mapInArrow(features, "label int, lines binary").collect()):
        f = np.frombuffer(lines, np.float32).reshape(-1, 9)
        for a in range(0, len(f), _SEGMENT):
            segments.append(f[a : a + _SEGMENT])
            states.append(label)
    if len(set(states)) < 2:
        return None
    return _fit(segments, np.array(states))


def _fit(segments: list[np.ndarray], states: np.ndarray, steps: int = 150) -> LineModel:
    """Raise the likelihood of the labelled sequences by gradient steps with running scales."""
    every = np.concatenate(segments)
    mean, scale = every.mean(0), every.std(0) + 1e-3
    n, most = len(segments), max(map(len, segments))
    x, real = np.zeros((n, most, every.shape[1] + 1)), np.zeros((n, most), bool)
    for i, s in enumerate(segments):
        x[i, : len(s), :-1], x[i, : len(s), -1], real[i, : len(s)] = (s - mean) / scale, 1, True
    share = np.bincount(states, minlength=2) / n
    weight = (0.5 / share)[states][:, None] * real / real.sum()
    both = real[:, 1:] & real[:, :-1]
    theta = np.zeros(2 * x.shape[2] + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    want = np.eye(2)[states]
    for step in range(1, steps + 1):
        w, pairs = theta[:-4].reshape(2, -1), theta[-4:].reshape(2, 2)
        score = x @ w.T
        ahead, back = score.copy(), np.zeros_like(score)
        for t in range(1, most):
            ahead[:, t] += np.logaddexp(ahead[:, t - 1, 0, None] + pairs[0], ahead[:, t - 1, 1, None] + pairs[1])
        for t in range(most - 2, -1, -1):
            nxt = score[:, t + 1] + back[:, t + 1]
            back[:, t] = np.where(both[:, t, None], np.logaddexp(nxt[:, 0, None] + pairs[:, 0], nxt[:, 1, None] + pairs[:, 1]), 0)
        total = np.logaddexp(*(ahead[:, 0] + back[:, 0]).T)[:, None, None]
        miss = (want[:, None] - np.exp(np.minimum(ahead + back - total, 0))) * weight[..., None]
        joint = np.exp(np.minimum(ahead[:, :-1, :, None] + pairs + (score + back)[:, 1:, None] - total[..., None], 0))
        pair_miss = ((want[:, None, :, None] * want[:, None, None] - joint) * (weight[:, 1:] * both)[..., None, None]).sum((0, 1))
        slope = np.concatenate([np.einsum("nts,ntf->sf", miss, x).ravel(), pair_miss.ravel()]) - 1e-4 * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineModel(mean, scale, theta[:-4].reshape(2, -1), theta[-4:].reshape(2, 2))


def best_states(scores: np.ndarray, pairs: np.ndarray) -> list[int]:
    """Viterbi decoding: the state sequence with the highest total score; ties go to content."""
    (p00, p01), (p10, p11) = pairs.tolist()
    rows = iter(scores.tolist())
    zero, one = next(rows)
    came = []
    for s0, s1 in rows:
        from_one0, from_one1 = one + p10 >= zero + p00, one + p11 >= zero + p01
        came.append((from_one0, from_one1))
        zero, one = s0 + (one + p10 if from_one0 else zero + p00), s1 + (one + p11 if from_one1 else zero + p01)
    state = int(one >= zero)
    states = [state]
    for step in reversed(came):
        state = int(step[state])
        states.append(state)
    return states[::-1]


def judge_lines(
    docs: DataFrame,
    model: LineModel | None,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_content: float = 0.5,
) -> DataFrame:
    """Counts and verdict for every text; one row per input row.

    Returns the id, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word equal to an earlier
    one), ``n_repeat_words`` (words in runs of five found twice or more), ``base_failed``
    (too few words or too many repeated), ``content_share`` (share of the words in content
    lines) and ``kept``. A null or empty text has no words: it fails and its share is 0.
    Without a model every line counts as content. Repeated rows are judged alike; other
    columns are ignored.
    """

    def judge(batches):
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                words = find_words(data, offsets)
                lines, repeated, n = find_lines(words), repeated_words(words, 5), end - first
                rows = lambda mask: counts_between(mask, offsets[:-1], offsets[1:])
                space = np.isin(data, [9, 10, 11, 12, 13, 32])
                counts = words.per_row, rows(~space & ((data & 0xC0) != 0x80)), rows(_SYMBOLS[data]), np.bincount(lines.row[lines.seen], minlength=n), np.bincount(words.row[repeated], minlength=n)
                content = np.ones(len(lines.row), bool)
                if model is not None and len(content):
                    x = (line_features(words, lines, repeated) - model.mean) / model.scale
                    scores = x @ model.weights[:, :-1].T + model.weights[:, -1]
                    cuts = np.flatnonzero(np.diff(lines.row)) + 1
                    content = np.concatenate([best_states(s, model.pairs) for s in np.split(scores, cuts)]).astype(bool)
                share = np.bincount(lines.row, lines.n_words * content, n) / np.maximum(words.per_row, 1)
                failed = (counts[0] < min_words) | (100 * counts[4] > max_repeat_percent * counts[0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), *(pa.array(c.astype(np.int64)) for c in counts), pa.array(failed), pa.array(share), pa.array(~failed & (share >= min_content))],
                    ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share", "kept"],
                )

    schema = (
        f"{id_col} {docs.schema[id_col].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, base_failed boolean, content_share double, kept boolean"
    )
    return docs.select(id_col, text_col).mapInArrow(judge, schema)


def label_lines_of(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows_per_label: int = 1500
) -> DataFrame:
    """Fit on a bounded labelled sample, then judge every text (see ``judge_lines``)."""
    return judge_lines(docs, fit_line_model(docs, labels, id_col, text_col, label_col, rows_per_label), id_col, text_col)
