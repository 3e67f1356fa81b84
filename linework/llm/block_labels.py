"""Main text of web pages by a recurrent labeller of their text blocks.

A bidirectional LSTM reads the blocks of a page in order, each as hashed vectors
of its tag path and its words. Every block is thus judged within the whole page. The
network is fitted on blocks of sampled pages, put together anew in layouts whose
labels are known: articles between menus, headers, sidebars, notices, adverts, forms,
comments and footers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.html_blocks import Path, text_blocks

PATH_DIMS, WORD_DIMS, HIDDEN = 48, 16, 24
#: Pages whose texts the labeller is fitted on, at most about this many.
SAMPLE_PAGES = 200
#: Blocks that are read together; pages of like length share a batch.
BATCH_BLOCKS = 20_000

#: What layouts call the parts that hold an article, and those that hold anything else.
ARTICLE_PARTS = [
    "article", "main", "main article", "div .content", "div .post", "div .entry .content", "section .article .body",
    "div .main .content", "div .story", "article .post div .text", "div .article", "main div .page .content",
]
OTHER_PARTS = [
    "nav", "nav ul li", "ul .menu li", "header", "div .header", "header nav ul li", "footer", "div .footer", "footer ul li", "aside",
    "div .sidebar", "aside .sidebar ul li", "div .cookie .notice", "div .notice", "div .banner", "div .consent", "div .ad", "div .ads",
    "div .advert", "div .advertisement", "div .sponsored", "div .promo", "form", "form .search", "form .newsletter div", "div .subscribe",
    "div .comments", "section .comments", "ol .comment .list li", "div .comment", "div .related ul li", "div .share", "div .breadcrumb",
    "div .popup", "div .login form",
]
ARTICLE_LEAVES = ["p", "p", "p", "p", "h", "h", "ul li", "ol li", "blockquote p", "table tr td", "pre", "div", "section p", ""]


@lru_cache(maxsize=100_000)
def _hashed(word: str, dims: int) -> np.ndarray:
    """A fixed random direction for each word."""
    return np.random.default_rng(zlib.crc32(word.encode())).standard_normal(dims).astype(np.float32) / np.sqrt(dims)


def _added(names: tuple[str, ...]) -> np.ndarray:
    """Sum of the directions of tags and names, those of headings alike."""
    names = [x.rstrip("123456") if x[0] == "h" and x[1:].isdigit() else x for x in names if x not in ("html", "body")]
    return np.sum([_hashed(x, PATH_DIMS) for x in names], axis=0) if names else np.zeros(PATH_DIMS, np.float32)


def _path_vector(path: Path, known: dict[int, np.ndarray]) -> np.ndarray:
    """The tags and names above a block; ``known`` keeps the vectors of a page's paths, so that none is summed twice."""
    new = []
    while path and id(path) not in known:
        new.append(path)
        path = path[1]
    vector = known[id(path)] if path else np.zeros(PATH_DIMS, np.float32)
    for one in reversed(new):
        vector = known[id(one)] = vector + _added(one[0])
    return vector


def block_features(blocks: list[tuple[Path, str, int]]) -> np.ndarray:
    """A row for each block: its path, a few of its words, its length and how much of it is links."""
    rows, known = np.zeros((len(blocks), PATH_DIMS + WORD_DIMS + 3), dtype=np.float32), {}
    for row, (path, text, linked) in zip(rows, blocks):
        row[:PATH_DIMS] = _path_vector(path, known)
        words = text.lower().encode().split(b" ")
        counts = np.bincount(np.array(list(map(zlib.crc32, words))) % WORD_DIMS, minlength=WORD_DIMS)
        row[PATH_DIMS:-3] = counts / len(words)  # each word adds to one dimension
        row[-3:] = np.log1p(len(text)) / 10, min(1, linked / len(text)), text[-1] in ".!?"
    return rows


class BlockLabeller:
    """Bidirectional LSTM with a logistic output for each block."""

    def __init__(self, inputs: int, hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        shape = (inputs + hidden + 1, 4 * hidden)
        self.gates = [rng.standard_normal(shape).astype(np.float32) / np.sqrt(inputs + hidden) for _ in range(2)]
        for gate in self.gates:
            gate[-1, hidden : 2 * hidden] += 1  # remember by default
        self.out = (rng.standard_normal(2 * hidden + 1) / np.sqrt(hidden)).astype(np.float32)

    @staticmethod
    def _read(gates: np.ndarray, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step of ``x`` ``(time, page, feature)``; padding keeps the state at zero."""
        size = gates.shape[1] // 4
        state = cell = np.zeros((x.shape[1], size), dtype=np.float32)
        inputs = x @ gates[: x.shape[2]] + gates[-1]
        states, kept = np.zeros((*x.shape[:2], size), dtype=np.float32), []
        for t in range(len(x)):
            raw = inputs[t] + state @ gates[x.shape[2] : -1]
            opened = 1 / (1 + np.exp(-raw[:, : 3 * size]))
            new = np.tanh(raw[:, 3 * size :])
            before, previous = cell, state
            cell = (opened[:, size : 2 * size] * cell + opened[:, :size] * new) * mask[t]
            squashed = np.tanh(cell)
            state = opened[:, 2 * size :] * squashed * mask[t]
            states[t] = state
            kept.append((opened, new, before, previous, squashed))
        return states, kept

    @staticmethod
    def _slopes(gates: np.ndarray, x: np.ndarray, mask: np.ndarray, kept: list, error: np.ndarray) -> np.ndarray:
        """Gradient of the gates for the gradient ``error`` of the states."""
        size, width = gates.shape[1] // 4, x.shape[2]
        slope = np.zeros_like(gates)
        later = cell = np.zeros((x.shape[1], size), dtype=np.float32)
        for t in range(len(x) - 1, -1, -1):
            opened, new, before, previous, squashed = kept[t]
            let, keep, show = opened[:, :size], opened[:, size : 2 * size], opened[:, 2 * size :]
            now = (error[t] + later) * mask[t]
            cell = (cell + now * show * (1 - squashed**2)) * mask[t]
            parts = [cell * new * let * (1 - let), cell * before * keep * (1 - keep), now * squashed * show * (1 - show), cell * let * (1 - new**2)]
            raw = np.hstack(parts)
            slope[:width] += x[t].T @ raw
            slope[width:-1] += previous.T @ raw
            slope[-1] += raw.sum(axis=0)
            later, cell = raw @ gates[width:-1].T, cell * keep
        return slope

    def _pad(self, pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), dtype=np.float32)
        mask = np.zeros((*x.shape[:2], 1), dtype=np.float32)
        for i, page in enumerate(pages):
            x[: len(page), i], mask[: len(page), i] = page, 1
        return x, mask

    def _both(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list, list]:
        one, kept = self._read(self.gates[0], x, mask)
        other, kept_back = self._read(self.gates[1], x[::-1], mask[::-1])
        return np.concatenate([one, other[::-1]], axis=2), kept, kept_back

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability that each block belongs to the article."""
        x, mask = self._pad(pages)
        states = self._both(x, mask)[0]
        odds = 1 / (1 + np.exp(-(states @ self.out[:-1] + self.out[-1])))
        return [odds[: len(page), i] for i, page in enumerate(pages)]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12, batch: int = 64, rate: float = 0.01) -> None:
        """Minimize the logistic loss with Adam."""
        rng = np.random.default_rng(1)
        weights = [*self.gates, self.out]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(pages), batch):
                chosen = order[at : at + batch]
                x, mask = self._pad([pages[i] for i in chosen])
                truth = self._pad([labels[i][:, None] for i in chosen])[0][:, :, 0]
                states, kept, kept_back = self._both(x, mask)
                odds = 1 / (1 + np.exp(-(states @ self.out[:-1] + self.out[-1])))
                error = (odds - truth) * mask[:, :, 0] / mask.sum()
                back = error[:, :, None] * self.out[:-1]
                size = back.shape[2] // 2
                slopes = [
                    self._slopes(self.gates[0], x, mask, kept, back[:, :, :size]),
                    self._slopes(self.gates[1], x[::-1], mask[::-1], kept_back, back[::-1, :, size:]),
                    np.append(np.tensordot(error, states, 2), error.sum()).astype(np.float32),
                ]
                step += 1
                for w, g, m, v in zip(weights, slopes, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def layouts(texts: list[str], count: int, seed: int = 0) -> Iterator[tuple[list[tuple[Path, str, int]], np.ndarray]]:
    """Pages of known labels: ``texts`` in the parts of randomly drawn layouts."""
    rng = np.random.default_rng(seed)

    def draw(options: list[str]) -> tuple[str, ...]:
        return tuple(options[rng.integers(len(options))].split())

    def path(*names: str) -> Path:
        return tuple(sorted(set(names))), ()

    def others(around: tuple[str, ...], most: int) -> Iterator[tuple[tuple[Path, str, int], int]]:
        for _ in range(rng.integers(most + 1)):
            part, leaf = draw(OTHER_PARTS), draw(["", "p", "p", "div", "span", "h"])
            for _ in range(rng.integers(1, 7)):
                words = texts[rng.integers(len(texts))].split(" ")
                text = " ".join(words[: rng.integers(1, 30)]) or "-"
                yield (path(*around, *part, *leaf), text, len(text) * int(rng.random() < 0.5)), 0

    for _ in range(count):
        shell = draw(["", "", "div", "div .wrapper", "div .container", "div .page"])
        around = (*shell, *draw(ARTICLE_PARTS))
        page = list(others(shell, 4))
        for _ in range(rng.integers(0, 15)):
            text = texts[rng.integers(len(texts))]
            page.append(((path(*around, *draw(ARTICLE_LEAVES)), text, 0), 1))
            page += others(around, 1) if rng.random() < 0.35 else ()
        page += others(shell, 4)
        if page:
            yield [block for block, _ in page], np.array([label for _, label in page], dtype=np.float32)


def fit_labeller(pages: list[str], count: int = 1500) -> BlockLabeller | None:
    """Fit a labeller on ``count`` layouts filled with the blocks of ``pages``, if there are any pages."""
    if not pages:
        return None
    texts = sorted({text[:2000] for page in pages for _, text, _ in text_blocks(page)}) or ["text"]
    made = list(layouts(texts, count))
    labeller = BlockLabeller(PATH_DIMS + WORD_DIMS + 3)
    labeller.fit([block_features(blocks) for blocks, _ in made], [labels for _, labels in made])
    return labeller


def extract_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``page_id, url, text``: the article of every page, its blocks joined by line feeds.

    The whole ``html`` is read. A page without article blocks, or with null
    html, has an empty text.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    filled = pages.where(F.col("html").rlike(r"[^\s]"))
    every = max(1, filled.count() // sample_pages)
    sample = filled.where(F.pmod(F.xxhash64("page_id", "html"), F.lit(every)) == 0).select("html").limit(2 * sample_pages).collect()
    if not sample:  # by chance
        sample = filled.select("html").limit(1).collect()
    labeller = fit_labeller(sorted(r[0] for r in sample))  # there is none only if all pages are blank

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                blocks = [text_blocks(page or "") for page in batch.column(2).to_pylist()]
                texts = [""] * len(blocks)
                order = sorted((i for i in range(len(blocks)) if blocks[i]), key=lambda i: len(blocks[i]))
                while order:
                    share = max(1, BATCH_BLOCKS // len(blocks[order[-1]]))  # the longest pages go first
                    chosen, order = order[-share:], order[:-share]
                    for i, odds in zip(chosen, labeller.predict([block_features(blocks[i]) for i in chosen])):
                        texts[i] = "\n".join([block[1] for block, p in zip(blocks[i], odds) if p >= 0.5])
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.mapInArrow(extract, "page_id long, url string, text string")
