"""Language identification by a bidirectional gated recurrent network.

The network reads bytes. Texts are cut into windows of `WINDOW` bytes, one GRU
runs over each window forwards and one backwards, and every byte position gets
a probability for each language. A document's probabilities are the means over
all its bytes, so whole texts count, however long they are.

Training is plain numpy: backpropagation through time over windows of a
bounded, balanced sample of labelled documents (`docs_per_language` excerpts of
`EXCERPT` characters each). Prediction is an Arrow UDF, so the plan has
no shuffle and a lost task is simply run again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprank.llm.text import boxed, unboxed, utf8_buffer

WINDOW = 32
EXCERPT = 2000
UNDETERMINED = "und"
_BATCH = 2048  # windows that run side by side


@dataclass
class LanguageModel:
    """`x` [2, 3H, 256] and `h` [2, 3H, H] are the input and recurrent weights of the
    forward and the backward network (gates: update, reset, candidate);
    `out` [L, 2H + 1] labels a position from both states and a constant.
    Texts in one of the languages rarely score below `least_score`."""

    languages: list[str]
    x: np.ndarray
    h: np.ndarray
    out: np.ndarray
    least_score: float = 0.0


def _run(x, h, codes, keep=None):
    """States after each step, [T, H, B], of one GRU over codes [T, B].
    Gates are (1 + tanh(a)) / 2. `keep` gets what backpropagation needs."""
    steps, n = codes.shape
    hidden = h.shape[1]
    states = np.zeros((steps + 1, hidden, n), np.float32)
    a, u = np.empty((3 * hidden, n), np.float32), np.empty((3 * hidden, n), np.float32)
    for t in range(steps):
        if keep is not None:
            a, u = np.empty_like(a), np.empty_like(u)
        before, after = states[t], states[t + 1]
        np.take(x, codes[t], axis=1, out=a, mode="clip")
        np.matmul(h, before, out=u)
        gates, new = a[:2 * hidden], a[2 * hidden:]
        gates += u[:2 * hidden]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        new += gates[hidden:] * u[2 * hidden:]
        np.tanh(new, out=new)
        np.subtract(before, new, out=after)
        after *= gates[:hidden]
        after += new
        if keep is not None:
            keep.append((a, u[2 * hidden:]))
    return states


def _back(h, codes, states, kept, d_states):
    """Gradients of the input and recurrent weights, given those of the states [T, H, B]."""
    steps, n = codes.shape
    hidden = h.shape[1]
    d_h, d_next = np.zeros_like(h), np.zeros((hidden, n), np.float32)
    d_inputs = np.empty((3 * hidden, steps, n), np.float32)
    for t in reversed(range(steps)):
        (a, u_new), before = kept[t], states[t]
        z, r, new = a[:hidden], a[hidden:2 * hidden], a[2 * hidden:]
        d = d_next + d_states[t]
        d_new = d * (1 - z) * (1 - new * new)
        d_z = d * (before - new) * 2 * z * (1 - z)
        d_r = d_new * u_new * 2 * r * (1 - r)
        d_inputs[:, t] = np.concatenate([d_z, d_r, d_new])
        d_u = np.concatenate([d_z, d_r, d_new * r])
        d_h += d_u @ before.T
        d_next = d * z + h.T @ d_u
    flat = codes.ravel()
    d_x = np.stack([np.bincount(flat, row.ravel(), 256) for row in d_inputs]).astype(np.float32)
    return d_x, d_h


def _probabilities(model: LanguageModel, forward, backward):
    """[L, T * B] language probabilities of every position; `backward` in reading order."""
    hidden = forward.shape[1]
    scores = np.matmul(model.out[:, :hidden], forward)
    scores += np.matmul(model.out[:, hidden:-1], backward)
    scores += model.out[:, -1:]
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def train(texts: list[str], labels: list[str], hidden: int = 8, steps: int = 400,
          batch: int = 256, rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """Fit the network on windows drawn from `texts`, each position labelled with
    its text's language. With fewer than two languages there is nothing to
    learn and every text gets the one there is."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    targets = np.array([languages.index(label) for label in labels])
    usable = [i for i, d in enumerate(data) if len(d) >= WINDOW]
    model = LanguageModel(
        languages, rng.normal(0, 0.3, (2, 3 * hidden, 256)).astype(np.float32),
        rng.normal(0, hidden ** -0.5, (2, 3 * hidden, hidden)).astype(np.float32),
        np.zeros((len(languages), 2 * hidden + 1), np.float32))
    if len(languages) < 2 or not usable:
        return model
    members = [np.array([i for i in usable if targets[i] == k]) for k in range(len(languages))]
    present = [k for k, m in enumerate(members) if len(m)]
    weights = [model.x, model.h, model.out]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        picked = [rng.choice(members[present[j % len(present)]]) for j in range(batch)]
        codes = np.stack([data[i][(at := rng.integers(0, len(data[i]) - WINDOW + 1)):at + WINDOW]
                          for i in picked], axis=1).astype(np.intp)
        # some windows end early, as the last one of a text does
        codes *= np.arange(WINDOW)[:, None] < rng.integers(4, 4 * WINDOW, batch)
        kept = [], []
        forward = _run(model.x[0], model.h[0], codes, kept[0])
        backward = _run(model.x[1], model.h[1], codes[::-1], kept[1])
        seen_back = backward[:0:-1]
        d = _probabilities(model, forward[1:], seen_back)
        d[:, targets[picked], np.arange(batch)] -= 1
        d /= WINDOW * batch
        d_out = np.concatenate([np.einsum("tlb,thb->lh", d, forward[1:]), np.einsum("tlb,thb->lh", d, seen_back),
                                d.sum(axis=(0, 2))[:, None]], axis=1)
        d_f = np.matmul(model.out[:, :hidden].T, d)
        d_b = np.matmul(model.out[:, hidden:-1].T, d)
        grads = [np.stack(g) for g in zip(_back(model.h[0], codes, forward, kept[0], d_f),
                                          _back(model.h[1], codes[::-1], backward, kept[1], d_b[::-1]))] + [d_out]
        scale = min(1.0, 1.0 / (1e-9 + float(np.sqrt(sum((g * g).sum() for g in grads)))))
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, (m, v) in zip(weights, grads, moments):  # Adam
            g = g * scale
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def score_texts(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of the most probable language of each text and its mean probability
    over all bytes (0 for empty texts)."""
    data, starts = utf8_buffer(texts)
    lengths = np.diff(starts)
    windows = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), windows)
    first = np.repeat(starts[:-1], windows) + WINDOW * (
        np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows))
    left = np.repeat(starts[1:], windows) - first
    sums = np.zeros((len(model.languages), len(lengths)))
    step = np.arange(WINDOW)[:, None]
    for at in range(0, len(owner), _BATCH):
        part = slice(at, at + _BATCH)
        inside = step < left[part]
        codes = data.take(first[part] + step, mode="clip") * inside
        codes = codes.astype(np.intp)
        forward = _run(model.x[0], model.h[0], codes)[1:]
        backward = _run(model.x[1], model.h[1], codes[::-1])[:0:-1]
        p = _probabilities(model, forward, backward)
        pooled = np.einsum("tlb,tb->lb", p, inside.astype(np.float32))
        for k, row in enumerate(pooled):
            sums[k] += np.bincount(owner[part], row, len(lengths))
    best = sums.argmax(axis=0)
    return best, sums[best, np.arange(len(lengths))] / np.maximum(lengths, 1)


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                       docs_per_language: int = 200, held_out: int = 50) -> LanguageModel:
    """Train on a bounded sample of `labelled`: for each language `docs_per_language` excerpts, in the
    order of a hash over key and excerpt. Keys may repeat or be null. Rows without text or language are
    left out. The next `held_out` excerpts of each language, or all if there are none, set the model's
    `least_score`: six tenths of the way from chance to the lowest of their scores."""
    place = F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.greatest(F.length(text) - EXCERPT, F.lit(1))).cast("int")
    excerpts = (labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
                .select(F.col(key).alias("key"), F.col(lang).alias("lang"),
                        F.col(text).substr(place + 1, F.lit(EXCERPT)).alias("excerpt"))
                .withColumn("order", F.xxhash64("key", "excerpt")))
    first = Window.partitionBy("lang").orderBy("order", "excerpt")
    rows = (excerpts.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= docs_per_language + held_out)
            .select("lang", "rank", "excerpt").collect())
    rows.sort(key=lambda row: (row.rank, row.lang))
    taught = [row for row in rows if row.rank <= docs_per_language]
    model = train([row.excerpt for row in taught], [row.lang for row in taught])
    if model.languages:
        readable = [row for row in rows if any(map(str.isalpha, row.excerpt))]
        others = [row.excerpt for row in readable if row.rank > docs_per_language] or [row.excerpt for row in readable]
        chance, scores = 1 / len(model.languages), score_texts(model, pa.array(others, pa.string()))[1]
        model.least_score = chance + 0.6 * (min([1.0, *scores]) - chance) - 1e-6
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                       prediction: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """`docs` with the predicted language and its probability (0 to 1).

    A null text, or one without a letter, is `und` with score 0, as is every
    text if the model has learned no language. Columns that already bear the
    two result names are replaced.
    """
    @F.arrow_udf("struct<lang string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, sure = score_texts(model, texts)
        return pa.StructArray.from_arrays(
            [pa.array(np.array(model.languages, object)[best], pa.string()), pa.array(sure)], ["lang", "score"])

    if not model.languages:
        return docs.withColumns({prediction: F.lit(UNDETERMINED), score: F.lit(0.0)})
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = (boxed(docs, text).withColumn("found", predict(F.col("text")))
             .select("document", "text", F.when(readable, F.col("found.lang")).otherwise(UNDETERMINED).alias(prediction),
                     F.when(readable, F.col("found.score")).otherwise(0.0).alias(score)))
    return unboxed(found, docs, [prediction, score], text)
