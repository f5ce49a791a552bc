"""Document quality from a linear-chain conditional random field over lines.

Each line is labelled good or bad from figures of its own text and of the lines beside it;
the chain makes neighbouring labels agree.  A document's score is the mean probability of
"good" over its lines, weighted by their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.numeric import hash_fraction
from agora.llm.common import as_bytes, slices, with_struct

FIGURES = 13
SLICE_BYTES = 1 << 20
# Byte classes whose share of a line is a figure.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~",
           bytes(range(0x80, 0x100)), b" \t\r\v\f"]
_CLASS = np.zeros(256, np.uint8)
for _k, _bytes in enumerate(CLASSES, 1):
    _CLASS[list(_bytes)] = _k
_SPACE = np.isin(np.arange(256), list(b" \t\r\v\f\n"))
# Odd random multipliers that hash a word by the places of its bytes.
_MIX = np.random.default_rng(7).integers(0, 1 << 63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)


def line_figures(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(figures of each line, its length, number of lines of each text).

    Figures: log length, the share of each byte class, log words, mean word length, share
    of words equal to the one before, share of words seen earlier in the line, and whether
    the line occurs again in its text.  An empty text is one empty line.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    length = ends - starts
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    lines = np.diff(np.searchsorted(ends, text_ends, side="right"), prepend=0)
    out = np.zeros((len(ends), FIGURES), np.float32)
    out[:, 0] = np.log1p(length)
    classes = _CLASS[data]
    for k in range(1, len(CLASSES) + 1):
        out[:, k] = np.add.reduceat(classes == k, starts, dtype=np.int32) / np.maximum(length, 1)
    gap = _SPACE[data]
    first = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    if len(first):
        size = np.add.reduceat(~gap, first, dtype=np.int64)
        place = np.arange(first[0], len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
        mixed = np.where(gap[first[0]:], np.uint64(0), _MIX[0][data[first[0]:]] * _MIX[1][place & 255])
        word = np.add.reduceat(mixed, first - first[0])
        line = np.searchsorted(ends, first)
        n = np.bincount(line, minlength=len(ends))
        again = np.zeros(len(word), bool)
        again[1:] = (word[1:] == word[:-1]) & (line[1:] == line[:-1])
        in_line = word ^ (line.astype(np.uint64) * _MIX[0][0])
        distinct = np.bincount(line[np.unique(in_line, return_index=True)[1]], minlength=len(ends))
        some = np.maximum(n, 1)
        out[:, 8] = np.log1p(n)
        out[:, 9] = np.log1p(np.bincount(line, size, len(ends)) / some)
        out[:, 10] = np.bincount(line, again, len(ends)) / some
        out[:, 11] = (n - distinct) / some
        whole = np.zeros(len(ends), np.uint64)
        order = np.arange(len(word)) - np.searchsorted(line, line)
        np.add.at(whole, line, word * _MIX[1][order & 255])
        whole ^= np.repeat(np.arange(len(texts)), lines).astype(np.uint64) * _MIX[0][1]
        _, at, times = np.unique(whole, return_inverse=True, return_counts=True)
        out[:, 12] = (times[at] > 1) & (n > 0)
    return out, length, lines


def with_neighbours(figures: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Figures of each line, of the lines before and after it, and a constant."""
    first = np.cumsum(lines) - lines
    before, after = np.roll(figures, 1, axis=0), np.roll(figures, -1, axis=0)
    before[first], after[first + lines - 1] = figures[first], figures[first + lines - 1]
    return np.concatenate((figures, before, after, np.ones((len(figures), 1), np.float32)), axis=1)


@dataclass
class LineModel:
    """Weights of the field: one per figure for "good", and the log potential of equal neighbours."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    stay: np.ndarray  # for two bad and two good lines in a row

    def inputs(self, figures: np.ndarray, lines: np.ndarray) -> np.ndarray:
        return with_neighbours((figures - self.centre) / self.scale, lines)


def marginals(logit: np.ndarray, stay: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    Returns each line's probability of "good", and that of it and the next line being both
    bad or both good (0 for the last line of a text).
    """
    emit = np.stack((np.zeros_like(logit), np.clip(logit, -40, 40)), axis=1)
    emit = np.exp(emit - emit.max(axis=1, keepdims=True))
    move = np.exp(np.array([[stay[0], 0.0], [0.0, stay[1]]]))
    first, order = np.cumsum(lines) - lines, np.argsort(-lines, kind="stable")
    longer = np.searchsorted(-lines[order], -np.arange(lines.max(initial=0)))  # texts with more than k lines
    forward, backward = emit.copy(), np.ones_like(emit)
    for k in range(len(longer)):
        at = first[order[:longer[k]]] + k
        if k:
            forward[at] *= forward[at - 1] @ move
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for k in range(len(longer) - 1, 0, -1):
        at = first[order[:longer[k]]] + k
        backward[at - 1] = (backward[at] * emit[at]) @ move.T
        backward[at - 1] /= backward[at - 1].sum(axis=1, keepdims=True)
    both = forward * backward
    good = both[:, 1] / both.sum(axis=1)
    pair = forward[:-1, :, None] * move * (emit[1:] * backward[1:])[:, None, :]
    pair /= pair.sum(axis=(1, 2), keepdims=True)
    equal = np.zeros_like(emit)
    equal[:-1] = np.stack((pair[:, 0, 0], pair[:, 1, 1]), axis=1)
    equal[first + lines - 1] = 0
    return good, equal


def fit(texts: list[tuple[int, np.ndarray]], *, steps: int = 250, penalty: float = 1e-3) -> LineModel:
    """The field that makes each line's label its text's; ``texts`` holds (label, figures).

    Maximises the likelihood with Adam; every text counts as much as its lines.
    """
    lines = np.array([len(f) for _, f in texts])
    figures = np.concatenate([f for _, f in texts])
    model = LineModel(figures.mean(axis=0), figures.std(axis=0) + 1e-3, np.zeros(0), np.zeros(2))
    x = model.inputs(figures, lines).astype(np.float64)
    label = np.repeat(np.array([y for y, _ in texts]), lines)
    inner = np.ones(len(label), bool)
    inner[np.cumsum(lines) - 1] = False
    seen = np.stack((inner & (label == 0), inner & (label == 1)), axis=1)
    value = np.zeros(x.shape[1] + 2)
    mean, spread = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        good, equal = marginals(x @ value[:-2], value[-2:], lines)
        slope = np.concatenate((x.T @ (label - good), (seen - equal).sum(axis=0))) / len(label) - penalty * value
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        value += 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    model.weights, model.stay = value[:-2], value[-2:]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", *, sample: int = 3_000, max_lines: int = 120) -> LineModel:
    """Learn the field from labelled documents (1 good, 0 bad).

    Fits on about ``sample`` labelled documents of up to ``max_lines`` lines, chosen by a
    hash of their id; that bounds what the fit holds.  Rows without a label are left out.
    Without both labels among them there is nothing to learn, which is an error.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    share = sample / max(1, known.count())
    chosen = known.where(hash_fraction("id", "quality") < share)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 64):
                rows = batch.slice(part, 64)
                figures, _, lines = line_figures(as_bytes(rows["text"]))
                parts = np.split(figures, np.cumsum(lines)[:-1])
                keep = [k for k, n in enumerate(lines) if n <= max_lines]
                yield pa.RecordBatch.from_arrays(
                    [rows["id"].cast(pa.string()).take(keep), rows["label"].take(keep),
                     pa.array([parts[k].tobytes() for k in keep], pa.binary())], ["id", "label", "figures"])

    # The sampled labels are a bounded number of rows.
    rows = (texts.join(F.broadcast(chosen), "id")
            .mapInArrow(run, "id string, label int, figures binary").collect())
    found = [(r["label"], np.frombuffer(bytes(r["figures"]), np.float32).reshape(-1, FIGURES))
             for r in sorted(rows, key=lambda r: (r["id"], r["label"], r["figures"]))]
    if len({label for label, _ in found}) < 2:
        raise ValueError("the labelled documents must hold both labels")
    return fit(found)


def score_quality(docs: DataFrame, model: LineModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better), ``lines`` and ``good_lines``.

    ``good_lines`` counts lines more likely good than bad.  Columns of these names are
    replaced.  A null or empty text is one empty line, scored like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[bytes]) -> np.ndarray:
        field = shared.value
        figures, length, lines = line_figures(texts)
        good, _ = marginals(field.inputs(figures, lines) @ field.weights, field.stay, lines)
        first, weight = np.cumsum(lines) - lines, np.maximum(length, 1)
        mean = np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)
        return np.stack((np.clip(mean, 0, 1), lines, np.add.reduceat(good >= 0.5, first, dtype=np.int64)))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [score(as_bytes(part)) for part in slices(texts, SLICE_BYTES)]
            found = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0))
            yield pa.StructArray.from_arrays(
                [pa.array(found[0]), pa.array(found[1].astype(np.int64)), pa.array(found[2].astype(np.int64))],
                ["score", "lines", "good_lines"])

    udf = F.arrow_udf(run, "score double, lines bigint, good_lines bigint").asNondeterministic()
    return with_struct(docs, udf(F.col(text_col)), ["score", "lines", "good_lines"])
