"""Main text of web pages, by a recurrent network that labels text blocks.

A page is read as the sequence of its text blocks. Each block is described by
its tag path and its words, both as sums of fixed random vectors, and by a few
counts. A bidirectional LSTM reads the sequence both ways, so every block is
labelled in view of the whole page. It learns from pages whose markup tells
the article apart, and from the same texts put into other markup, where often
nothing but the context tells.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.tables import map_batches
from textloom.llm.words import ALPHANUMERIC, word_hashes

#: Pages the labeller is fitted on, at most about.
SAMPLE = 400
PATH_SIZE, WORD_SIZE, COUNTS, HIDDEN = 24, 12, 5, 16
#: Padded blocks that the network reads at once.
READ = 1 << 14

#: Tags that do not end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s"
                   " samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without content or end tag.
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Names in tags, classes, ids and roles that mark an article or something else.
ARTICLE = frozenset("article main".split())
OTHER = frozenset("nav header footer aside form head menu sidebar ad ads advert comments comment"
                  " cookie notice banner".split())

#: Containers for other versions of a page: of articles, and of everything else.
_ARTICLE_BOXES = ("article", "main", 'div class="content"', 'div class="post-body"',
                  'div id="article-body"', 'section class="entry-content"', 'div class="story"',
                  'div role="main"', 'div class="text"', "div")
_OTHER_BOXES = ("nav", "header", "footer", "aside", "form", 'div class="sidebar"',
                'div class="comments"', 'section id="comments"', 'ol class="comment-list"',
                'div class="cookie-notice"', 'div class="banner notice"', 'div class="ad"',
                'div class="advert"', 'div class="sponsored"', 'ul class="menu"',
                'div class="related"', 'div class="share"', 'div class="newsletter"', "div")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def _vectors(rows: int, size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).choice([-1.0, 1.0], (rows, size)).astype(np.float32)


_PATH_VECTORS = _vectors(4096, PATH_SIZE, 1) * 0.5
_WORD_VECTORS = _vectors(4096, WORD_SIZE, 2)


@lru_cache(maxsize=20_000)
def _element(tag: str, attributes: str) -> tuple[np.ndarray, frozenset[str]]:
    """Vector and names of one element."""
    names = [tag]
    for found in _NAMES.findall(attributes):
        names += re.findall(r"[a-z]+", "".join(found).lower())
    return sum(_PATH_VECTORS[crc32(n.encode()) & 4095] for n in names), frozenset(names)


def _marked(names: frozenset[str], attributes: str) -> bool | None:
    """Whether an element's markup says that it holds the article, or something else."""
    if names & OTHER:
        return False
    return True if names & ARTICLE else None


def _rebuilt_mark(names: frozenset[str], attributes: str) -> bool | None:
    return True if "data-main" in attributes else False if "data-other" in attributes else None


@dataclass
class Blocks:
    """The text blocks of a page with what the network reads besides the words."""

    texts: list[str]
    paths: list[np.ndarray]
    links: list[float]
    marks: list[bool]


def read_blocks(html: str, mark: Callable = _marked) -> Blocks:
    """Splits a page at its block tags; scripts, styles and comments are left out.

    Unclosed and stray tags do no harm: an end tag closes everything up to its
    start tag and is ignored without one, and a new paragraph, list item or
    heading ends an open paragraph.
    """
    page = Blocks([], [], [], [])
    stack = [("", np.zeros(PATH_SIZE, np.float32), False)]
    # Where the open elements of each tag stand in the stack.
    opened: dict[str, list[int]] = {}
    parts: list[str] = []
    linked, in_link = 0, False

    def flush() -> None:
        nonlocal linked
        text = " ".join(entities.unescape("".join(parts)).split())
        if text:
            page.texts.append(text)
            page.paths.append(stack[-1][1])
            page.links.append(min(1.0, linked / len(text)))
            page.marks.append(stack[-1][2])
        parts.clear()
        linked = 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            opened[stack.pop()[0]].pop()

    def take(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) * in_link

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            take(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not token[2]
            elif tag == "br":
                parts.append(" ")
        elif tag:
            flush()
            in_link = False
            if token[2]:
                if opened.get(tag):
                    close(opened[tag][-1])
            elif tag not in VOID:
                if stack[-1][0] == "p" or stack[-1][0] == tag == "li":
                    close(len(stack) - 1)
                vector, names = _element(tag, token[4])
                own = mark(names, token[4])
                opened.setdefault(tag, []).append(len(stack))
                stack.append((tag, stack[-1][1] + vector, stack[-1][2] if own is None else own))
    take(html[at:])
    flush()
    return page


def block_vectors(page: Blocks) -> np.ndarray:
    """What the network reads of each block."""
    count = len(page.texts)
    encoded = [t.lower().encode("utf-8", "replace") for t in page.texts]
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in encoded])[:-1]])
    hashes, firsts, _ = word_hashes(np.frombuffer(b"\n".join(encoded), np.uint8), ALPHANUMERIC)
    block = np.searchsorted(starts, firsts, side="right") - 1
    number = np.bincount(block, minlength=count)
    words = np.zeros((count, WORD_SIZE), np.float32)
    filled = np.flatnonzero(number)
    if len(filled):
        begins = np.searchsorted(block, filled)
        words[filled] = np.add.reduceat(
            _WORD_VECTORS[(hashes & np.uint64(4095)).astype(int)], begins, axis=0)
        # One length for all, so that a word repeated a thousand times is no outlier.
        words /= np.linalg.norm(words, axis=1, keepdims=True) + 1.0
    counts = np.stack([np.log1p(number) / 4, page.links, np.log1p(np.diff(
        np.append(starts, starts[-1] + len(encoded[-1]) + 1))) / 6,
        np.arange(count) / count, np.full(count, np.log(count) / 4)], axis=1)
    return np.concatenate([np.array(page.paths), words * 2.0, counts], axis=1).astype(np.float32)


class BlockLabeller:
    """A bidirectional LSTM over block vectors with one output for each block."""

    def __init__(self, inputs: int = PATH_SIZE + WORD_SIZE + COUNTS, hidden: int = HIDDEN,
                 seed: int = 3):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {}
        for side in ("forward", "backward"):
            self.weights[side] = draw.normal(
                0, 1 / np.sqrt(inputs + hidden), (inputs + hidden + 1, 4 * hidden))
            self.weights[side][-1, hidden:2 * hidden] = 1.0
        self.weights["out"] = draw.normal(0, 0.3, 2 * hidden + 1)
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, side: str, x: np.ndarray, real: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one direction for padded sequences (pages, blocks, inputs)."""
        size, weights = self.hidden, self.weights[side]
        into = x @ weights[:x.shape[2]] + weights[-1]
        back = weights[x.shape[2]:-1]
        state = np.zeros((len(x), size), np.float32)
        cell = np.zeros_like(state)
        states = np.zeros((*x.shape[:2], size), np.float32)
        steps = range(x.shape[1])
        for t in steps if side == "forward" else reversed(steps):
            gates = into[:, t] + state @ back
            sigmoid = 1 / (1 + np.exp(-gates[:, :3 * size]))
            put, hold, show = np.split(sigmoid, 3, axis=1)
            new = np.tanh(gates[:, 3 * size:])
            here = real[:, t, None]
            after = here * (hold * cell + put * new)
            squeezed = np.tanh(after)
            if keep is not None:
                keep.append((t, state, cell, put, hold, show, new, squeezed))
            cell, state = after, here * show * squeezed
            states[:, t] = state
        return states

    def logits(self, x: np.ndarray, real: np.ndarray, kept: tuple | None = None) -> np.ndarray:
        both = np.concatenate([self._run(side, x, real, kept and kept[i]) for i, side in
                               enumerate(("forward", "backward"))], axis=2)
        if kept:
            kept[2].append(both)
        return both @ self.weights["out"][:-1] + self.weights["out"][-1]

    def gradients(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict:
        """Slope of the mean log loss over all real blocks, for every weight."""
        kept = ([], [], [])
        scores = self.logits(x, real, kept)
        error = (1 / (1 + np.exp(-scores)) - labels) * real / real.sum()
        size, out = self.hidden, self.weights["out"]
        slopes = {"out": np.append(np.einsum("bt,bth->h", error, kept[2][0]), error.sum())}
        for i, side in enumerate(("forward", "backward")):
            weights = self.weights[side]
            back = weights[x.shape[2]:-1]
            slope = np.zeros_like(weights)
            to_state = np.zeros((len(x), size), np.float32)
            to_cell = np.zeros_like(to_state)
            for t, state, cell, put, hold, show, new, squeezed in reversed(kept[i]):
                here = real[:, t, None]
                to_state = (to_state + error[:, t, None] * out[i * size:(i + 1) * size]) * here
                to_cell = (to_cell + to_state * show * (1 - squeezed ** 2)) * here
                gates = np.concatenate([
                    to_cell * new * put * (1 - put), to_cell * cell * hold * (1 - hold),
                    to_state * squeezed * show * (1 - show), to_cell * put * (1 - new ** 2)],
                    axis=1)
                slope[:x.shape[2]] += x[:, t].T @ gates
                slope[x.shape[2]:-1] += state.T @ gates
                slope[-1] += gates.sum(axis=0)
                to_state, to_cell = gates @ back.T, to_cell * hold
            slopes[side] = slope
        return slopes

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 14,
            batch: int = 48, speed: float = 0.015, seed: int = 5) -> BlockLabeller:
        """Trains with Adam on pages of block vectors and their 0 or 1 labels."""
        draw, number = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        by_length = np.argsort([len(p) for p in pages], kind="stable")
        batches = [by_length[i:i + batch] for i in range(0, len(pages), batch)]
        for step in range(rounds):
            pace = speed * (1 - step / rounds)
            for i in draw.permutation(len(batches)):
                x, real = padded([pages[j] for j in batches[i]])
                y = padded([labels[j][:, None] for j in batches[i]])[0][:, :, 0]
                number += 1
                for k, slope in self.gradients(x, real, y).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    square[k] = 0.99 * square[k] + 0.01 * slope ** 2
                    self.weights[k] -= (pace * mean[k] / (1 - 0.9 ** number) / (np.sqrt(
                        square[k] / (1 - 0.99 ** number)) + 1e-8)).astype(np.float32)
        return self

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page belongs to the main text."""
        answers: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: -len(pages[i]))
        start = 0
        while start < len(order):
            rows = max(1, READ // len(pages[order[start]]))
            group = order[start:start + rows]
            scores = self.logits(*padded([pages[i] for i in group]))
            for i, row in zip(group, scores, strict=True):
                answers[i] = row[:len(pages[i])] > 0
            start += rows
        return answers


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of different length in one array, and which of its places are real."""
    longest = max(map(len, rows))
    real = np.array([[1.0] * len(r) + [0.0] * (longest - len(r)) for r in rows], np.float32)
    return np.stack([np.pad(r, ((0, longest - len(r)), (0, 0))) for r in rows]), real


def rebuilt_page(page: Blocks, draw: np.random.Generator) -> str:
    """The texts of a page in other markup, with the article marked by an attribute."""
    article = [t for t, m in zip(page.texts, page.marks, strict=True) if m]
    other = [t for t, m in zip(page.texts, page.marks, strict=True) if not m] or ["menu"]

    def box(kind: str, body: str, mark: str) -> str:
        return f"<{kind} {mark}>{body}</{kind.split()[0]}>"

    def boxed_other() -> str:
        kind = str(draw.choice(_OTHER_BOXES))
        # Comments and notices are prose like the article's; menus are links.
        prose = draw.random() < 0.5 and kind != "div"
        source = article if prose and article else other
        texts = [str(draw.choice(source))[:int(draw.integers(10, 300))]
                 for _ in range(draw.integers(1, 6))]
        inner = "p" if prose else "li"
        return box(kind, "".join(f"<{inner}>{entities.escape(t)}</{inner}>" if prose else
                                 f'<{inner}><a href="/">{entities.escape(t[:30])}</a></{inner}>'
                                 for t in texts), "data-other")

    body = "".join(f"<{'h1' if i == 0 else 'p'}>{entities.escape(t)}</{'h1' if i == 0 else 'p'}>"
                   for i, t in enumerate(article))
    if draw.random() < 0.3:
        body += boxed_other()
    before = "".join(boxed_other() for _ in range(draw.integers(1, 4)))
    after = "".join(boxed_other() for _ in range(draw.integers(1, 4)))
    return (f"<html><body>{before}{box(str(draw.choice(_ARTICLE_BOXES)), body, 'data-main')}"
            f"{after}</body></html>")


def train_block_labeller(pages: DataFrame, sample: int = SAMPLE, versions: int = 2
                         ) -> BlockLabeller:
    """Fits the labeller to about ``sample`` pages, chosen by a hash of the page.

    Pages without a marked article teach nothing. Each other page is also read
    in ``versions`` different markups.
    """
    pages = pages.select("html").filter(F.length("html") > 0)
    share = min(1.0, sample / max(1, pages.count()))
    chosen = pages.filter(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < share * (1 << 20))
    draw = np.random.default_rng(11)
    vectors, labels = [], []
    for html in sorted(row["html"] for row in chosen.toLocalIterator()):
        page = read_blocks(html)
        if not any(page.marks):
            continue
        for version in [page, *(read_blocks(rebuilt_page(page, draw), _rebuilt_mark)
                                for _ in range(versions))]:
            # Long pages are read in pieces here, so that none outweighs the others.
            every, marks = block_vectors(version), np.array(version.marks, np.float32)
            for start in range(0, len(every), 200):
                vectors.append(every[start:start + 200])
                labels.append(marks[start:start + 200])
    labeller = BlockLabeller()
    return labeller.fit(vectors, labels) if vectors else labeller


def _extractor(labeller):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                pages = [read_blocks(h or "") for h in part.column(2).to_pylist()]
                vectors = [block_vectors(p) if p.texts else np.zeros((0, 1)) for p in pages]
                texts = ["\n".join(t for t, main in zip(p.texts, keep, strict=True) if main)
                         for p, keep in zip(pages, labeller.value.label(vectors), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"])
    return run


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """One row per row of ``pages``: the main text of its whole html.

    Reads page_id, url and html; other columns are ignored. Character
    references are decoded, white space in a block becomes one space, and
    blocks are joined in page order by a newline. The text is empty if html is
    null or has no main text. An empty table gives an empty result.

    Columns: page_id, url, text, n_chars.
    """
    held = pages.sparkSession.sparkContext.broadcast(labeller)
    return map_batches(pages.select("page_id", "url", "html"), _extractor(held),
                       "page_id long, url string, text string, n_chars long")
