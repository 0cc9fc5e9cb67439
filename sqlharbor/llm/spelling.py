"""Grouping spelling variants: words of a corpus that are one edit apart.

The pairs come from composing three finite-state machines: the minimised acceptor
of the vocabulary, a transducer that makes exactly one edit, and the acceptor
again. Up to the edit both sides are in the same state, at the edit they part, and
after it they must read the same letters; so each state of the acceptor is edited
once, however many words lead through it.

No task needs the whole vocabulary. A word is sent out with a window of it left
open and the rest fixed, and words with equal rests start from a common state. An
edit lies in either half of a word, so two windows find every pair. Where very many
words share a rest, their windows are halved again. A window of one letter ends
that: only words that differ in this letter share its rest.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlharbor.llm.staging import staged

LETTERS = "A-Za-zÀ-ÿ"
PIECE_CHARS = 1 << 20
COUNTED_WORDS = 200_000  # distinct words a task counts before it passes them on
CROWDED = 20_000  # words with a common rest above which windows are halved
WINDOW = ["size", "left", "right", "rest"]
FOUND = "word string, n_near long, near_n long, near string"


def count_words(docs: DataFrame, text: str, min_length: int) -> DataFrame:
    """How often each word of at least ``min_length`` letters occurs: ``word``, ``n``."""
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")
    gap = re.compile(f"[^{LETTERS}]")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for b in batches:
            for value in b.column(0):
                whole = value.as_py().encode().lower().decode()  # bytes know ASCII letters only
                at = 0
                while at < len(whole):
                    cut = gap.search(whole, at + PIECE_CHARS)
                    end = cut.start() if cut else len(whole)
                    seen.update(word.findall(whole, at, end))
                    at = end
                if len(seen) > COUNTED_WORDS:
                    yield counts(seen)
                    seen.clear()
        yield counts(seen)

    def counts(seen: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()),
                                           pa.array(seen.values(), pa.int64())], ["word", "n"])

    return docs.select(text).where(F.col(text).isNotNull()).mapInArrow(
        count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def open_window(size: Column, left: Column, right: Column) -> Column:
    """The window between ``left`` and ``right`` fixed letters, for pairs whose shorter word has ``size``."""
    rest = F.concat(F.substring("word", F.lit(1), left), F.lit("\0"),
                    F.substring("word", F.char_length("word") - right + 1, right))
    return F.struct(size.alias("size"), left.alias("left"), right.alias("right"), rest.alias("rest"))


def halves(size: Column, left: Column, right: Column) -> Column:
    middle = left + F.floor((size - left - right) / 2).cast("int")
    return F.array(open_window(size, left, size - middle), open_window(size, middle, right))


def windows(words: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Each word with its open windows, such that any two words one edit apart share exactly one rest
    in which that edit can be made."""
    none = F.lit(0)
    length = F.char_length("word")
    current = words.select("word", "n", F.explode(F.concat(
        halves(length, none, none), halves(length - 1, none, none))).alias("w")).select(
            "word", "n", "w.*")
    done = None
    while True:
        full = staged(current.groupBy(*WINDOW).count().where(
            (F.col("count") > crowded) & (F.col("size") - F.col("left") - F.col("right") > 1)
        ).drop("count"), "crowded-windows")
        if full.isEmpty():
            return current if done is None else done.union(current)
        settled = current.join(full, WINDOW, "left_anti").select("word", "n", *WINDOW)
        done = settled if done is None else done.union(settled)
        current = staged(current.join(full, WINDOW).select("word", "n", F.explode(
            halves(F.col("size"), F.col("left"), F.col("right"))).alias("w")).select(
                "word", "n", "w.*"), "halved-windows")


class Acceptor:
    """Minimal deterministic automaton of sorted strings: per state whether it ends one, and its arcs."""

    def __init__(self, strings: list[str]):
        self.states: list[tuple[bool, dict[str, int]]] = []
        self._known: dict[tuple, int] = {}
        self._open: list[list] = [[False, {}]]  # the states that the last string led through
        last = ""
        for s in strings:
            shared = len(commonprefix((last, s)))
            self._close(last, shared)
            self._open += [[False, {}] for _ in s[shared:]]
            self._open[-1][0] = True
            last = s
        self._close(last, 0)
        self.start = self._register(*self._open[0])

    def _close(self, last: str, depth: int) -> None:
        """Settle the states deeper than ``depth``, which no later string can lead through."""
        while len(self._open) > depth + 1:
            state = self._register(*self._open.pop())
            self._open[-1][1][last[len(self._open) - 1]] = state

    def _register(self, ends: bool, arcs: dict[str, int]) -> int:
        key = (ends, *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.states)
            self.states.append((ends, arcs))
        return self._known[key]

    def common(self, a: int, b: int, not_first: str = "") -> list[str]:
        """Strings that lead to an end from both states and don't begin with ``not_first``."""
        found, todo = [], [(a, b, "")]
        while todo:
            a, b, read = todo.pop()
            (a_ends, a_arcs), (b_ends, b_arcs) = self.states[a], self.states[b]
            if a_ends and b_ends:
                found.append(read)
            todo += [(a_arcs[c], b_arcs[c], read + c) for c in a_arcs.keys() & b_arcs.keys()
                     if read or c != not_first]
        return found

    def edited(self, state: int) -> list[tuple[str, str]]:
        """Pairs of strings from ``state`` on whose only difference is made right here.

        A letter is replaced, or the second string has one more. That letter must differ from the
        next one, or else the edit would belong to a later state.
        """
        arcs = self.states[state][1]
        pairs = [(x + s, y + s) for x, y in combinations(arcs, 2) for s in self.common(arcs[x], arcs[y])]
        return pairs + [(s, x + s) for x in arcs for s in self.common(arcs[x], state, not_first=x)]

    def one_edit_apart(self) -> Iterator[tuple[str, str]]:
        """The acceptor composed with one edit and itself: all pairs it accepts, each once."""
        made: dict[int, list[tuple[str, str]]] = {}
        todo = [(self.start, "")]
        while todo:
            state, read = todo.pop()
            if state not in made:
                made[state] = self.edited(state)
            for a, b in made[state]:
                yield read + a, read + b
            todo += [(target, read + c) for c, target in self.states[state][1].items()]


def near_words(size: int, left: int, right: int, counts: dict[str, int]) -> Iterator[tuple]:
    """Per word that has any: number of near words in this window, and the commonest of them."""
    some = next(iter(counts))
    before, after = some[:left], some[len(some) - right:]
    found: dict[str, list] = {}
    for a, b in Acceptor(sorted(w[left:len(w) - right] for w in counts)).one_edit_apart():
        # Longer pairs belong to the next size; a letter added at the very end of a window
        # belongs to the window after it, if there is one.
        if len(a) > size - left - right or (right and b.startswith(a)):
            continue
        a, b = before + a + after, before + b + after
        for word, near in ((a, b), (b, a)):
            best = (-counts[near], near)
            held = found.setdefault(word, [0, best])
            held[0] += 1
            held[1] = min(held[1], best)
    for word, (n, (less, near)) in found.items():
        yield word, n, -less, near


def enumerate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of every window; rows come grouped by window."""
    current, counts, rows = None, {}, []

    def result() -> pa.RecordBatch:
        types = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          ["word", "n_near", "near_n", "near"])

    for b in batches:
        for word, n, *window in zip(*(c.to_pylist() for c in b.columns)):
            if window != current:
                if len(counts) > 1:
                    rows += near_words(*current[:3], counts)
                current, counts = window, {}
            counts[word] = n
        if rows:
            yield result()
            rows = []
    if len(counts) > 1:
        rows += near_words(*current[:3], counts)
        if rows:
            yield result()


def follow(forms: DataFrame, hops: int) -> DataFrame:
    """The last form that chains of up to ``hops`` forms lead to, from ``word`` and ``form``.

    Each round joins the table with itself and so doubles the hops taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(hops, 1)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """Group the words of a corpus with the much commoner word they probably stand for.

    A word is a run of Latin letters, lower-cased within ASCII, with at least ``min_length``
    letters and ``min_count`` occurrences in all texts together. Two words are near if one
    inserted, deleted or replaced letter tells them apart. Returns per ``word``:

    - ``form``: the commonest near word, if at least ``ratio`` times as common, else NULL;
      the first in code-point order of several equally common ones
    - ``root``: where following forms ends; the word itself if it has none
    - ``n``, ``n_near``, ``form_n``: its occurrences, its near words, the form's occurrences

    NULL and empty texts hold no words, repeated rows count each time, and a table without
    words gives no rows. ``ratio`` must be above 1 and ``min_length`` at least 2.
    """
    words = staged(count_words(docs, text, min_length).where(F.col("n") >= min_count), "words")
    pairs = windows(words).repartition(*WINDOW).sortWithinPartitions(*WINDOW).select(
        "word", "n", *WINDOW).mapInArrow(enumerate_pairs, FOUND)
    near = pairs.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    judged = staged(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "near-words")
    most = judged.agg(F.max("form_n")).first()[0] or min_count
    roots = follow(judged.where("form is not null"), int(math.log(most / min_count, ratio)) + 1)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
