"""Main text of web pages, chosen block by block with a recurrent network.

A page is read as the sequence of its text blocks. Each block is described by
the tags, classes and ids on the way from the root to it, by its words, both as
hashed vectors, and by its length. A bidirectional LSTM reads the sequence in
both directions, so whether a block belongs to the main text is decided with the
whole page in view. The network learns from page layouts put together at random
from the names that page authors give to articles, menus, adverts and the like.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlharbor.llm.optimizer import Adam
from sqlharbor.llm.words import NOT_ALPHANUMERIC, find_words, groups

# A quote opens a value only right after an equals sign; elsewhere it is a character like others.
# Both patterns take an unclosed tag up to the end of the page, so no search has to start again.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)"""
                 r"""((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(>|\Z)""", re.S)
PLAIN_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(>|\Z)", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
RAW = {"script", "style", "template", "svg", "iframe", "object", "noembed"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn",
          "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Opening one of these ends an open element of the same kind; any block ends a paragraph.
SIBLINGS = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

PATH_SLOTS, WORD_SLOTS = 4096, 1024
PATH_DIM, WORD_DIM, HIDDEN = 16, 4, 16

# Names found on parts of a page that are not its main text.
ASIDE_TAGS = ("nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog")
ASIDE_NAMES = ("nav", "navbar", "navigation", "menu", "header", "masthead", "footer", "sidebar",
               "side", "aside", "notice", "cookie", "cookies", "consent", "banner", "alert", "gdpr",
               "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo",
               "promotion", "comments", "comment", "commentlist", "reader", "disqus", "reply",
               "replies", "discussion", "form", "newsletter", "subscribe", "signup", "login",
               "search", "share", "social", "related", "recommended", "breadcrumb", "breadcrumbs",
               "pagination", "widget", "popup", "modal", "toolbar", "copyright", "tags", "legal")
MAIN_NAMES = ("content", "article", "post", "entry", "story", "main", "text", "body", "page")
MAIN_INNER = (("p",), ("p",), ("p",), ("h1",), ("h2",), ("h3",), ("ul", "li"), ("ol", "li"),
              ("blockquote",), ("blockquote", "p"), ("pre",), ("table", "tr", "td"), ("div",),
              ("div", "p"), ("section", "p"), ("section", "h2"), ("figure", "figcaption"),
              ("dl", "dd"), ())
INNER_TAGS = (("ul", "li"), ("p",), (), ("div",), ("h1",), ("h2",), ("h3",), ("article", "p"),
              ("div", "p"), ("blockquote",), ("table", "tr", "td"))
Block = tuple[tuple[int, ...], str]


def slot(name: str) -> int:
    return zlib.crc32(name.encode()) % PATH_SLOTS


def blocks(page: str) -> list[Block]:
    """Text blocks in page order: hashed names on the way to each, and its decoded text.

    Where a quote is never closed, so that a tag would run to the end of the page,
    this tag and all later ones end at the next ``>`` whatever is quoted.
    """
    out: list[Block] = []
    stack: list[tuple[str, tuple[int, ...]]] = []
    held: list[str] = []
    at, pattern = 0, TAG

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            out.append((tuple(s for name, slots in stack if name not in INLINE for s in slots),
                        text))

    while m := pattern.search(page, at):
        if m[4] == "":
            if pattern is PLAIN_TAG:  # no tag, as nothing closes it
                break
            pattern = PLAIN_TAG
            continue
        held.append(page[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if name not in INLINE and name != "br":
            flush()
        if name == "br":
            held.append(" ")
        elif m[1]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
        elif name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not m[3].endswith("/"):
            i = len(stack) - 1
            while name not in INLINE and i >= 0 and stack[i][0] in INLINE | SIBLINGS:
                if stack[i][0] == "p" or stack[i][0] == name:
                    del stack[i:]
                    break
                i -= 1
            words = re.findall(r"[a-z]+", " ".join(NAMES.findall(m[3])).lower())
            stack.append((name, (slot("<" + name), *map(slot, words))))
    held.append(page[at:])
    flush()
    return out


class Lstm:
    """One direction of the network: time runs along the first axis."""

    def __init__(self, size: int, rng: np.random.Generator):
        self.params = [rng.normal(0, size ** -0.5, (size, 4 * HIDDEN)),
                       rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 4 * HIDDEN)),
                       np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)]

    def forward(self, x: np.ndarray, trace: list | None = None) -> np.ndarray:
        wx, wh, bias = self.params
        drive = x @ wx + bias
        h = c = np.zeros((x.shape[1], HIDDEN))
        out = np.empty((*x.shape[:2], HIDDEN))
        for t in range(len(x)):
            z = drive[t] + h @ wh
            gates = 1 / (1 + np.exp(-z[:, :3 * HIDDEN]))
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN:])
            old, c = (h, c), f * c + i * g
            level = np.tanh(c)
            h = o * level
            out[t] = h
            if trace is not None:
                trace.append((i, f, o, g, level, *old))
        return out

    def backward(self, x: np.ndarray, trace: list, slope: np.ndarray
                 ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Gradients for the input and the parameters, given those for the output."""
        wx, wh, _ = self.params
        dz = np.empty((*x.shape[:2], 4 * HIDDEN))
        dwh = np.zeros_like(wh)
        dh = dc = np.zeros((x.shape[1], HIDDEN))
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, level, h0, c0 = trace[t]
            dh = dh + slope[t]
            dc = dc + dh * o * (1 - level ** 2)
            dz[t] = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f),
                                    dh * level * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
            dwh += h0.T @ dz[t]
            dh, dc = dz[t] @ wh.T, dc * f
        return dz @ wx.T, [np.einsum("tbi,tbo->io", x, dz), dwh, dz.sum(axis=(0, 1))]


@dataclass
class Batch:
    """Blocks of several pages: hashed names and words with the block each belongs to."""

    path: np.ndarray
    path_block: np.ndarray
    word: np.ndarray
    word_block: np.ndarray
    shape: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]]) -> Batch:
        flat = [b for page in pages for b in page]
        words = find_words([text.encode() for _, text in flat], NOT_ALPHANUMERIC)
        sizes = [len(path) for path, _ in flat]
        n_words = np.bincount(words.owner, minlength=len(flat))
        return cls(np.array([s for path, _ in flat for s in path], dtype=np.int64),
                   np.repeat(np.arange(len(flat)), sizes),
                   (words.hashes % np.uint64(WORD_SLOTS)).astype(np.int64), words.owner,
                   np.stack([np.log1p(n_words) / 5, n_words < 4], axis=1).astype(float),
                   np.array([len(page) for page in pages]))

    def grid(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Page of each block, and its place from the front and from the back."""
        page = np.repeat(np.arange(len(self.lengths)), self.lengths)
        nth = np.arange(len(page)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        return page, nth, self.lengths[page] - 1 - nth


class BlockLabeller:
    """Bidirectional LSTM that tells main text from the rest of a page."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        size = PATH_DIM + WORD_DIM + 2
        self.paths = rng.normal(0, 0.3, (PATH_SLOTS, PATH_DIM))
        self.words = rng.normal(0, 0.1, (WORD_SLOTS, WORD_DIM))
        self.ahead, self.back = Lstm(size, rng), Lstm(size, rng)
        self.dense = rng.normal(0, 0.2, 2 * HIDDEN + size)
        self.bias = np.zeros(1)

    def scores(self, b: Batch, trace: dict | None = None) -> np.ndarray:
        """Log-odds that each block is main text."""
        n = len(b.shape)
        share = 1 / np.maximum(1, np.bincount(b.word_block, minlength=n))
        x = np.zeros((n, PATH_DIM + WORD_DIM + 2))
        np.add.at(x[:, :PATH_DIM], b.path_block, self.paths[b.path])
        for d in range(WORD_DIM):
            x[:, PATH_DIM + d] = np.bincount(b.word_block, self.words[b.word, d], n) * share
        x[:, -2:] = b.shape
        page, nth, left = b.grid()
        states = []
        for name, lstm, place in (("ahead", self.ahead, nth), ("back", self.back, left)):
            grid = np.zeros((b.lengths.max(initial=1), len(b.lengths), x.shape[1]))
            grid[place, page] = x
            steps = None if trace is None else []
            states.append(lstm.forward(grid, steps)[place, page])
            if trace is not None:
                trace[name] = (grid, steps, place)
        joined = np.concatenate([*states, x], axis=1)
        if trace is not None:
            trace |= {"joined": joined, "page": page, "share": share}
        return joined @ self.dense + self.bias

    def fit(self, pages: list[list[Block]], labels: list[list[int]], epochs: int = 4,
            size: int = 32, rate: float = 0.01, seed: int = 5) -> BlockLabeller:
        adam = Adam([self.paths, self.words, self.dense, self.bias, *self.ahead.params,
                     *self.back.params], rate)
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), size):
                rows = order[at:at + size]
                b, trace = Batch.of([pages[i] for i in rows]), {}
                wanted = np.array([v for i in rows for v in labels[i]])
                slope = (1 / (1 + np.exp(-self.scores(b, trace))) - wanted) / len(wanted)
                joined = np.outer(slope, self.dense)
                dx, grads = joined[:, 2 * HIDDEN:], []
                for k, (name, lstm) in enumerate((("ahead", self.ahead), ("back", self.back))):
                    grid, steps, place = trace[name]
                    down = np.zeros((*grid.shape[:2], HIDDEN))
                    down[place, trace["page"]] = joined[:, k * HIDDEN:(k + 1) * HIDDEN]
                    dgrid, own = lstm.backward(grid, steps, down)
                    dx = dx + dgrid[place, trace["page"]]
                    grads += own
                dpaths, dwords = np.zeros_like(self.paths), np.zeros_like(self.words)
                np.add.at(dpaths, b.path, dx[b.path_block, :PATH_DIM])
                np.add.at(dwords, b.word, (dx[:, PATH_DIM:PATH_DIM + WORD_DIM]
                                           * trace["share"][:, None])[b.word_block])
                adam.update([dpaths, dwords, trace["joined"].T @ slope, slope.sum(keepdims=True),
                             *grads])
        return self


def random_page(rng: random.Random, words: Sequence[str]) -> tuple[list[Block], list[int]]:
    """A made-up page layout: its blocks, and 1 for those of the main text."""
    root = [slot("<html"), slot("<body")] if rng.random() < 0.9 else []
    found: list[tuple[Block, int]] = []

    def text(short: bool) -> str:
        return " ".join(rng.choices(words, k=rng.randint(1, 8 if short else 40)))

    def aside(base: list[int]) -> None:
        name = rng.choice(ASIDE_NAMES)
        holder = ([slot("<" + rng.choice(ASIDE_TAGS))] if rng.random() < 0.4 else
                  [slot("<" + rng.choice(("div", "section", "ul", "p", "article"))), slot(name)])
        for _ in range(rng.randint(1, 5)):
            inner = [slot("<" + t) for t in rng.choice(INNER_TAGS)]
            found.append(((tuple(base + holder + inner), text(rng.random() < 0.6)), 0))

    found.append((((slot("<html"), slot("<head"), slot("<title")), text(True)), 0))
    for _ in range(rng.randint(0, 4)):
        aside(root)
    kind = rng.random()
    main = root + ([slot("<article")] if kind < 0.6 else [slot("<main")] if kind < 0.7 else
                   [slot("<div"), slot(rng.choice(MAIN_NAMES))] if kind < 0.88 else
                   [slot("<div")] if kind < 0.94 else [])
    if rng.random() < 0.2:
        main = root + [slot("<main"), slot("<article")]
    for _ in range(rng.choice((0, 2, 5, 10, 20, 40)) + rng.randint(1, 4)):
        if rng.random() < 0.08:
            aside(main)
        inner = [slot("<" + t) for t in rng.choice(MAIN_INNER)]
        found.append(((tuple(main + inner), text(rng.random() < 0.3)), 1))
    for _ in range(rng.randint(0, 4)):
        aside(root if rng.random() < 0.8 else main)
    return [b for b, _ in found], [label for _, label in found]


def train_labeller(words: Sequence[str], pages: int = 1800, seed: int = 11) -> BlockLabeller:
    rng = random.Random(seed)
    made = [random_page(rng, words) for _ in range(pages)]
    return BlockLabeller().fit([p for p, _ in made], [v for _, v in made])


def sample_words(pages: DataFrame, column: str, limit: int = 5000) -> list[str]:
    """At most ``limit`` words of the pages, to fill made-up layouts with."""
    words = pages.select(F.explode(F.slice(F.regexp_extract_all(
        F.coalesce(F.col(column), F.lit("")), F.lit(r"\p{L}{2,20}"), F.lit(0)), 40, 60)).alias("w"))
    return sorted(r["w"] for r in words.limit(limit).collect()) or ["text"]


def main_texts(pages: Sequence[str], model: BlockLabeller) -> list[str]:
    found = [blocks(p) for p in pages]
    out = [""] * len(pages)
    # Pages of similar length go together, so that little of the grid is padding.
    order = sorted((i for i, page in enumerate(found) if page), key=lambda i: len(found[i]))
    for part in groups([len(found[i]) for i in order], 4000):
        own = order[part]
        keep = iter((model.scores(Batch.of([found[i] for i in own])) > 0).tolist())
        for i in own:
            out[i] = " ".join([text for _, text in found[i] if next(keep)])
    return out


def extract_main_text(pages: DataFrame, model: BlockLabeller, column: str = "html",
                      out: str = "text") -> DataFrame:
    """Replace the markup of each page by its main text.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space in page order. A page without main
    text, and one that is NULL or empty, gives an empty text. All other columns
    stay; one already named like the output is replaced.
    """
    source = pages.select(*(c for c in pages.columns if c not in (column, out)), column)
    at = len(source.columns) - 1

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            raw = [p or "" for p in b.column(at).to_pylist()]
            for part in groups([len(p) for p in raw], 4 << 20):
                rows = b.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:at], pa.array(main_texts(raw[part], model), pa.string())],
                    [*rows.schema.names[:at], out])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:at]),
                        f"`{out}` string"])
    return source.mapInArrow(apply, schema)
