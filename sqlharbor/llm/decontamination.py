"""Finding test items of benchmarks inside training documents.

Test items form a BM25 inverted index, and every passage of every document is a
query against it. A passage is scored against an item by the share of the item's
own BM25 weight that its words cover, so a whole copy scores 1 whatever the item.
Items stand in blocks. For each term the index keeps the largest share it
contributes within a block; when those maxima, added over a passage's terms, stay
below the threshold, no item of the block can reach it and the block is skipped.
Items of the remaining blocks are scored exactly, and those at or above the
threshold are verified: five-word shingles of both the question and the answer
must reappear in the passage. An item that is a single text is verified as a
whole, since a changed word weighs twice as much in a half.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlharbor.llm.words import NOT_ALPHANUMERIC, Words, find_words, groups

K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
SHINGLE = 5
ROUNDING = 1e-3  # block maxima are single precision
INDEX_BYTES = 1 << 20  # item text indexed at a time; more items take further passes
MATCH = ("doc_id long, item_id long, score double, question_overlap double, "
         "answer_overlap double")


def split_words(texts: list[str]) -> Words:
    return find_words([t.lower().encode() for t in texts], NOT_ALPHANUMERIC)


def shingle_size(words: Words, i: int) -> int:
    return int(min(SHINGLE, words.first[i + 1] - words.first[i]))


def part_shingles(words: Words, i: int) -> np.ndarray:
    """All shingles of text ``i``; a shorter text is one shingle of its own length."""
    first, last = words.first[i:i + 2]
    size = shingle_size(words, i)
    part = Words(words.hashes[first:last], words.owner, words.first, words.data, words.text_starts)
    return part.shingles(size) if size else np.zeros(0, np.uint64)


@dataclass
class ItemStatistics:
    """What BM25 needs to know of all items: their number and lengths, and how many hold each term."""

    count: int
    words: int
    longest: int
    terms: np.ndarray
    df: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str, str]]) -> ItemStatistics:
        words = split_words([f"{q} {a}" for _, q, a in items])
        lengths = np.diff(words.first)
        terms, term = np.unique(words.hashes, return_inverse=True)
        held = np.unique(term * max(1, len(items)) + words.owner) // max(1, len(items))
        return cls(len(items), int(lengths.sum()), int(lengths.max(initial=1)), terms,
                   np.bincount(held, minlength=len(terms)))

    def __add__(self, other: ItemStatistics) -> ItemStatistics:
        terms, term = np.unique(np.concatenate([self.terms, other.terms]), return_inverse=True)
        df = np.zeros(len(terms), dtype=np.int64)
        np.add.at(df, term, np.concatenate([self.df, other.df]))
        return ItemStatistics(self.count + other.count, self.words + other.words,
                              max(self.longest, other.longest), terms, df)


@dataclass
class ItemIndex:
    """Postings of test items: per term the share of each item's weight it covers.

    ``postings`` names the (term, block) pairs that have any, in order, and
    ``shares`` holds a row with the block's items for each. ``parts`` has the
    shingles and their size of each item's question, answer and whole text.
    """

    ids: np.ndarray
    terms: np.ndarray
    postings: np.ndarray
    shares: np.ndarray
    block_max: np.ndarray
    parts: list[list[tuple[np.ndarray, int]]]
    longest: int

    @classmethod
    def build(cls, items: list[tuple[int, str, str]], known: ItemStatistics) -> ItemIndex:
        """Index some of the items; ``known`` covers all, so scores don't depend on the others here."""
        questions = split_words([q for _, q, _ in items])
        answers = split_words([a for _, _, a in items])
        owner = np.concatenate([questions.owner, answers.owner])
        hashes = np.concatenate([questions.hashes, answers.hashes])
        terms, term = np.unique(hashes, return_inverse=True)
        pairs, tf = np.unique(term * len(items) + owner, return_counts=True)
        term, item = pairs // len(items), pairs % len(items)
        lengths = np.bincount(owner, minlength=len(items))
        df = known.df[np.searchsorted(known.terms, terms)]
        idf = np.log1p((known.count - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * lengths * known.count / max(1, known.words))
        weight = idf[term] * tf * (K1 + 1) / (tf + norm[item])
        share = weight / np.bincount(item, weight, len(items))[item]
        blocks = -(-len(items) // BLOCK_ITEMS)
        postings, row = np.unique(term * blocks + item // BLOCK_ITEMS, return_inverse=True)
        shares = np.zeros((len(postings), BLOCK_ITEMS))
        shares[row, item % BLOCK_ITEMS] = share
        best = np.zeros((len(terms), blocks), dtype=np.float32)
        best.flat[postings] = shares.max(axis=1, initial=0)
        whole = split_words([f"{q} {a}" for _, q, a in items])
        parts = [[(np.unique(part_shingles(questions, i)), shingle_size(questions, i)),
                  (np.unique(part_shingles(answers, i)), shingle_size(answers, i)),
                  (part_shingles(whole, i), shingle_size(whole, i))] for i in range(len(items))]
        return cls(np.array([i for i, _, _ in items]), terms, postings, shares, best, parts,
                   known.longest)

    def matches(self, texts: list[str], threshold: float, overlap: float, halved: bool
                ) -> Iterator[tuple[int, int, float, float, float]]:
        """(text number, item number, score, question overlap, answer overlap) per passage and item.

        Passages are twice as long as the longest item and overlap by half, so
        a copy of any item lies whole in one of them.
        """
        words = split_words(texts)
        if not len(words.hashes) or not len(self.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = self.terms[at] == words.hashes
        stride, counts = self.longest, np.diff(words.first)
        # Every word belongs to the passage that starts at its stride and to the one before.
        position = np.arange(len(words.hashes)) - words.first[words.owner]
        strides = np.maximum(1, -(-counts // stride))
        base = np.cumsum(strides) - strides
        passage = base[words.owner] + position // stride
        earlier = known & (position >= stride)
        keys = np.unique(np.concatenate([passage[known] * len(self.terms) + at[known],
                                         (passage[earlier] - 1) * len(self.terms) + at[earlier]]))
        if not len(keys):
            return
        passage, term = keys // len(self.terms), keys % len(self.terms)
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        ends = np.append(starts[1:], len(keys))
        shingles: dict[int, np.ndarray] = {}
        for low in range(0, self.block_max.shape[1], 64):
            bound = np.add.reduceat(self.block_max[term, low:low + 64], starts, axis=0)
            rows, blocks = np.nonzero(bound >= threshold - ROUNDING)
            for row, block in zip(rows.tolist(), (blocks + low).tolist()):
                score = self.block_scores(term[starts[row]:ends[row]], block)
                for k in np.flatnonzero(score >= threshold):
                    item = block * BLOCK_ITEMS + int(k)
                    number = int(passage[starts[row]])
                    text = int(np.searchsorted(base, number, side="right")) - 1
                    first = words.first[text] + (number - base[text]) * stride
                    last = min(first + 2 * stride, words.first[text + 1])
                    found = []
                    for part, size in self.parts[item]:
                        if size not in shingles and size:
                            shingles[size] = words.shingles(size)
                        # A text shorter than a shingle has none; its neighbours' don't count.
                        end = max(first, last - size + 1)
                        found.append(float(np.isin(part, shingles[size][first:end]).mean())
                                     if size else 1.0)
                    if (found[2] if halved else min(found[:2])) >= overlap:
                        yield text, item, float(score[k]), found[0], found[1]

    def block_scores(self, terms: np.ndarray, block: int) -> np.ndarray:
        """Exact scores of the items of one block for a passage with these terms."""
        held = terms[self.block_max[terms, block] > 0]
        rows = np.searchsorted(self.postings, held * self.block_max.shape[1] + block)
        return self.shares[rows].sum(axis=0)


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               threshold: float = 0.6, overlap: float = 0.8, halved: bool = False) -> DataFrame:
    """Documents that contain a test item: one row per document and item.

    ``items`` has ``item_id``, ``question`` and ``answer``. ``score`` is the best
    share of the item's BM25 weight that a passage covers, and both overlaps are
    shares of five-word shingles found again. Letter case and punctuation don't
    count.

    Question and answer must each reach ``overlap``. With ``halved`` they are the
    halves of a single text, and ``overlap`` is asked of all its shingles, those
    across the middle too. At 0.8 that still takes about half of either half.

    An item without any word and documents with a NULL text match nothing. An
    item with only a question, or only an answer, is judged by that part. Rows
    with a NULL document or item id are left out; repeated rows count once.
    """
    items = items.select(F.col("item_id").cast("long"), F.coalesce("question", F.lit("")),
                         F.coalesce("answer", F.lit(""))).toDF("item_id", "question", "answer")
    items = items.where("item_id is not null").distinct()
    size = items.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[0] or 0
    passes = max(1, math.ceil(size / INDEX_BYTES))
    source = docs.where(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).cast("long"), F.col(text))

    def share(turn: int) -> list[tuple[int, str, str]]:
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).collect()
        return sorted(tuple(r) for r in rows if any(map(str.isalnum, r["question"] + r["answer"])))

    held = share(0)
    known = ItemStatistics.of(held)
    for turn in range(1, passes):
        known += ItemStatistics.of(share(turn))
    found = None
    for turn in range(passes):
        index = ItemIndex.build(share(turn) if turn else held, known)
        part = source.mapInArrow(
            searcher(docs.sparkSession.sparkContext.broadcast(index), threshold, overlap, halved),
            MATCH)
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id", "item_id").agg(
        *(F.max(c).alias(c) for c in ("score", "question_overlap", "answer_overlap")))


def searcher(shared, threshold: float, overlap: float, halved: bool):
    """A batch function over (document id, text) that searches a broadcast index."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for b in batches:
            ids, texts = b.column(0), b.column(1)
            for part in groups(pc.binary_length(texts).to_pylist()):
                hits = list(own.matches(texts[part].to_pylist(), threshold, overlap, halved))
                keys = ids[part].to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[h[0]] for h in hits], pa.int64()),
                     pa.array([int(own.ids[h[1]]) for h in hits], pa.int64()),
                     *(pa.array([h[i] for h in hits], pa.float64()) for i in (2, 3, 4))],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return search
