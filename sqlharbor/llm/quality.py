"""Quality rules for documents, led by how well their text compresses.

Prose compresses within a band that depends on its length. Text that shrinks
much further repeats itself; text that hardly shrinks is noise such as encoded
data. The whole document is judged, and so is each chunk of it, because a long
clean text can hide a repetitive or random stretch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlharbor.llm.words import WHITE_SPACE, find_words, groups

# Bytes from which a band holds, then the least and the largest compressed share allowed.
# Below 200 bytes the frame around the compressed data outweighs them, so any share passes.
BANDS = ((0, 0.0, math.inf), (200, 0.25, 0.95), (1000, 0.20, 0.85), (4000, 0.18, 0.80),
         (20000, 0.15, 0.75))
CHUNK = 4096
BAD_CHUNKS = 0.3
LEVEL = 3
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STRIPPED = " \t\n\x0b\f\r"
WINDOW = 5
MIN_WORDS = 10
REPEATED_PERCENT = 20
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ratio double, n_chunks long, n_bad_chunks long")


def in_band(size: int, ratio: float) -> bool:
    _, low, high = next(b for b in reversed(BANDS) if size >= b[0])
    return low <= ratio <= high


def compression(text: bytes, codec: zstandard.ZstdCompressor) -> tuple[float, int, int]:
    """Compressed share of the whole text, its chunks, and those outside their band."""
    if not text:
        return 1.0, 0, 0
    whole = len(codec.compress(text)) / len(text)
    if len(text) <= CHUNK:
        return whole, 1, int(not in_band(len(text), whole))
    bad = n = 0
    for at in range(0, len(text), CHUNK):
        chunk = text[at:at + CHUNK]
        bad += not in_band(len(chunk), len(codec.compress(chunk)) / len(chunk))
        n += 1
    return whole, n, bad


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(STRIPPED)]
    return len(lines) - len(set(lines))


def word_counts(texts: list[bytes]) -> list[np.ndarray]:
    """Words, characters in words, symbols, and words in repeated five-word windows."""
    words = find_words(texts, WHITE_SPACE)
    bounds = np.append(words.text_starts, len(words.data))

    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[bounds])

    chars = per_text(~WHITE_SPACE[words.data] & (words.data & 0xC0 != 0x80))
    symbols = per_text(SYMBOLS[words.data])
    windows = words.shingles(WINDOW)
    n = len(windows)
    inside = words.owner[:n] == words.owner[WINDOW - 1:][:n] if n else np.zeros(0, bool)
    # Adding the text's number keeps equal windows of different texts apart.
    keys = windows + words.owner[:n].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    starts = np.flatnonzero(inside)
    order = starts[np.argsort(keys[starts])]
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    twice = order[np.append(same, False) | np.append(False, same)[:len(order)]] if len(order) else order
    np.add.at(again, twice, 1)
    np.add.at(again, twice + WINDOW, -1)
    covered = np.cumsum(again[:-1]) > 0
    return [np.diff(words.first), chars, symbols,
            np.bincount(words.owner[covered], minlength=len(texts))]


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word and repetition counts, compression figures and the verdict ``kept``.

    ``base_failed`` marks texts of fewer than ten words and texts of whose words
    more than a fifth lie in repeated five-word windows. ``kept`` also needs a
    compressed share inside the band for the text's length, and no more than
    three in ten chunks outside theirs.

    A NULL text counts as empty: it fails. Columns already named like the
    outputs are replaced, all others stay.
    """
    names = [part.split()[0] for part in RESULT.split(", ")]
    source = docs.drop(*names, "base_failed", "kept")
    at = source.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdCompressor(level=LEVEL)
        for b in batches:
            sizes = pc.fill_null(pc.binary_length(b.column(at)), 0).to_pylist()
            for part in groups(sizes):
                rows = b.slice(part.start, part.stop - part.start)
                texts = [t or "" for t in rows.column(at).to_pylist()]
                raw = [t.encode() for t in texts]
                n_words, chars, symbols, repeats = word_counts(raw)
                packed = np.array([compression(t, codec) for t in raw]).reshape(-1, 3)
                columns = [n_words, chars, symbols, np.array([repeated_lines(t) for t in texts]),
                           repeats, packed[:, 0], *packed[:, 1:].astype(np.int64).T]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *map(pa.array, columns)], [*rows.schema.names, *names])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema),
                        RESULT])
    size = F.coalesce(F.octet_length(text), F.lit(0))
    low = high = F.lit(None)
    for start, least, most in BANDS:
        low = F.when(size >= start, least).otherwise(low)
        high = F.when(size >= start, most).otherwise(high)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return (source.mapInArrow(judge, schema).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("ratio").between(low, high)
                        & (F.col("n_bad_chunks") <= BAD_CHUNKS * F.col("n_chunks"))))
