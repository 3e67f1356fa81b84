"""Language of every word, and of the whole text, by a linear-chain conditional random field.

A word's features are its letters' trigrams, its first and last bytes and the word
itself, all hashed. Transitions between neighbouring words are learned with
them on passages that switch between languages, so forward-backward can label
code-switched text word by word. A text's language is the one with the largest
expected number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.words import FOLDED_CODES, Texts, Words, find_words, mix, range_hashes, text_slices

#: Hashed features of each kind.
BUCKETS = 1 << 16
#: Words of a text's chain that are worked through one by one; such stretches of all texts go side by side.
STRETCH = 64
#: The model is fitted on at most about this many passages of each language, each this many characters long.
PASSAGES, PASSAGE_CHARS = 500, 1500
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages, feature weights ``(kind, bucket, language)`` and transition weights between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _features(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word's own features (word, beginning, end), and of the trigram at each byte."""
    codes = FOLDED_CODES[texts.data]
    starts, ends = words.starts, words.ends
    spans = ((starts, ends), (starts, np.minimum(starts + 3, ends)), (np.maximum(ends - 3, starts), ends))
    own = np.stack([range_hashes(codes, a, b) >> np.uint64(48) for a, b in spans]).astype(np.int64)
    padded = np.concatenate([codes, np.zeros(2, dtype=np.uint64)])
    grams = padded[:-2] + padded[1:-1] * np.uint64(3) + padded[2:] * np.uint64(7)
    return own, (mix(grams) >> np.uint64(48)).astype(np.int64)


def _emissions(model: LanguageModel, texts: Texts, words: Words) -> np.ndarray:
    """Score of every language for every word."""
    own, grams = _features(texts, words)
    scores = sum(model.weights[k][own[k]] for k in range(3))
    if len(scores):
        ends = np.minimum(words.ends, len(grams) - 1)  # only the last word can end with the data
        spans = np.column_stack([words.starts, ends]).ravel()
        scores += np.add.reduceat(model.weights[3][grams], spans, axis=0)[::2]
    return scores


def _stretch_layout(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of every word in a grid with a row for each stretch of at most ``length`` words, and each text's number of rows."""
    sizes = np.diff(offsets)
    rows = -(-sizes // length)
    within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
    return np.repeat((np.cumsum(rows) - rows) * length, sizes) + within, rows


def _messages_between(scores: np.ndarray, step: np.ndarray, used: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What all earlier and all later words of its text tell each stretch of ``(time, stretch, language)``."""
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    before, after = np.ones_like(local[0]), np.ones_like(local[0])
    if rows.max(initial=0) < 2:
        return before, after
    through = local[0][:, :, None] * np.eye(len(step))  # (stretch, language of its first word, of its last)
    for t in range(1, len(local)):
        now = (through @ step) * local[t][:, None, :]
        through = np.where(used[t][:, None, None], now / now.max(axis=(1, 2), keepdims=True), through)
    first = np.cumsum(rows) - rows
    for k in range(1, int(rows.max())):
        at = first[rows > k] + k
        message = np.einsum("ni,nij->nj", before[at - 1], through[at - 1]) @ step
        before[at] = message / message.sum(axis=1, keepdims=True)
    for k in range(int(rows.max()) - 1, 0, -1):
        at = first[rows > k] + k
        message = np.einsum("nij,nj->ni", through[at], after[at]) @ step.T
        after[at - 1] = message / message.sum(axis=1, keepdims=True)
    return before, after


def _forward_backward(
    scores: np.ndarray, step: np.ndarray, before: np.ndarray | float = 1.0, after: np.ndarray | float = 1.0, used: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marginals of chains ``(time, chain, language)``, with the scaled messages of both directions.

    ``before`` and ``after`` are messages from outside; places that aren't ``used`` at a chain's end count for nothing.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    forward, backward = np.empty_like(local), np.ones_like(local)
    backward[-1] = after
    forward[0] = local[0] * before
    forward[0] /= forward[0].sum(axis=1, keepdims=True)
    for t in range(1, len(local)):
        now = (forward[t - 1] @ step) * local[t]
        forward[t] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(local) - 2, -1, -1):
        now = (local[t + 1] * backward[t + 1]) @ step.T
        backward[t] = now / now.sum(axis=1, keepdims=True)
        if used is not None:
            backward[t] = np.where(used[t + 1][:, None], backward[t], backward[t + 1])
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), forward, local * backward


def word_languages(model: LanguageModel, texts: Texts, words: Words) -> np.ndarray:
    """Probability of every language for every word, given all words of its text."""
    place, rows = _stretch_layout(words.offsets, STRETCH)
    count = len(model.languages)
    grid, used = np.zeros((rows.sum() * STRETCH, count)), np.zeros(rows.sum() * STRETCH, dtype=bool)
    grid[place], used[place] = _emissions(model, texts, words), True
    if not len(grid):
        return grid
    stretches, used = np.ascontiguousarray(grid.reshape(-1, STRETCH, count).transpose(1, 0, 2)), used.reshape(-1, STRETCH).T
    step = np.exp(model.transitions)
    marginals = _forward_backward(stretches, step, *_messages_between(stretches, step, used, rows), used)[0]
    return marginals.transpose(1, 0, 2).reshape(-1, count)[place]


def fit_languages(texts: list[str], labels: list[str], epochs: int = 4, length: int = 32, seed: int = 0) -> LanguageModel:
    """Fit features and transitions together on chains that switch language now and then."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    _, _, data = next(text_slices(pa.array(texts, pa.string()), 1 << 40))
    words = find_words(data)
    own, grams = _features(data, words)
    truth = np.repeat([languages.index(x) for x in labels], np.diff(words.offsets))
    weights, steps = np.zeros((4, BUCKETS, len(languages))), np.full((4, BUCKETS, len(languages)), 1e-6)
    transitions, moved = np.eye(len(languages)), np.full((len(languages), len(languages)), 1e-6)
    # runs of 4 to 32 words, in random order, are strung together to chains
    cuts, at = [], 0
    while at < len(truth):
        cuts.append(at)
        at += int(rng.integers(4, 33))
    runs = np.split(np.arange(len(truth)), cuts[1:])
    for _ in range(epochs):
        order = np.concatenate([runs[i] for i in rng.permutation(len(runs))])
        order = order[: len(order) // length * length].reshape(-1, length)
        for at in range(0, len(order), 128):
            chosen = order[at : at + 128].T  # (time, chain)
            flat = chosen.ravel()
            sizes = words.ends[flat] - words.starts[flat]
            letters = np.arange(sizes.sum()) + np.repeat(words.starts[flat] - np.cumsum(sizes) + sizes, sizes)
            owner = np.repeat(np.arange(len(flat)), sizes)
            seen = rng.random(len(flat)) < 0.5  # half of the words must do without the word itself
            scores = weights[1][own[1][flat]] + weights[2][own[2][flat]] + weights[0][own[0][flat]] * seen[:, None]
            np.add.at(scores, owner, weights[3][grams[letters]])
            step = np.exp(transitions)
            marginals, forward, later = _forward_backward(scores.reshape(*chosen.shape, -1), step)
            pairs = forward[:-1, :, :, None] * step * later[1:, :, None, :]
            expected = (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
            np.subtract.at(expected, (truth[chosen[:-1]].ravel(), truth[chosen[1:]].ravel()), 1)
            moved += expected**2
            transitions -= 0.2 * expected / np.sqrt(moved)
            error = marginals.reshape(len(flat), -1).copy()
            error[np.arange(len(flat)), truth[flat]] -= 1
            for kind, index, part in ((0, own[0][flat[seen]], error[seen]), (1, own[1][flat], error), (2, own[2][flat], error), (3, grams[letters], error[owner])):
                buckets, which = np.unique(index, return_inverse=True)
                slope = np.zeros((len(buckets), len(languages)))
                np.add.at(slope, which, part)
                steps[kind][buckets] += slope**2
                weights[kind][buckets] -= 0.2 * slope / np.sqrt(steps[kind][buckets])
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def learn_languages(labelled: DataFrame, passages: int = PASSAGES) -> LanguageModel | None:
    """Fit a model on a bounded sample of ``doc_id, text, lang``; None without labelled text.

    From each sampled document comes one passage at a place given by a hash of its id.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}  # a row for each language
    if not counts:
        return None
    share = F.coalesce(*(F.when(F.col("lang") == x, F.lit(min(1.0, passages / n))) for x, n in counts.items()))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    room = F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id", F.lit(1)), room) + 1).cast("int")
    sample = labelled.where(chance < share).select("lang", F.substring("text", start, F.lit(PASSAGE_CHARS)).alias("text"))
    rows = sorted((r["text"], r["lang"]) for r in sample.limit(2 * passages * len(counts)).collect())
    return fit_languages([r[0] for r in rows], [r[1] for r in rows]) if rows else None


def label_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, read from the whole ``text`` alone.

    ``score`` is the part of the words expected to be in that language. A null text,
    or one without a letter, is ``und`` with score 0. Columns of those names are
    replaced.
    """
    docs = docs.drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    at = docs.columns.index("text")
    names = [*docs.columns, "lang_pred", "score"]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_slices(batch.column(at)):
                words = find_words(texts)
                upto = np.zeros((len(words.starts) + 1, len(model.languages)))
                np.cumsum(word_languages(model, texts, words), axis=0, out=upto[1:])
                expected = np.diff(upto[words.offsets], axis=0)
                best = expected.argmax(axis=1)
                score = expected.max(axis=1) / np.maximum(np.diff(words.offsets), 1)
                latin = np.concatenate([[0], np.cumsum((texts.data | 32) - np.uint8(97) < 26)])[texts.offsets]
                lettered = np.diff(latin) > 0
                for i in np.flatnonzero(~lettered):
                    rest = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode()
                    lettered[i] = any(c.isalpha() for c in rest)
                found = np.where(lettered, np.array(model.languages, dtype=object)[best], UNKNOWN)
                part = batch.slice(row, end - row)
                score = np.where(lettered, score.clip(0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string()), pa.array(score)], names)

    return docs.mapInArrow(label, docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)
