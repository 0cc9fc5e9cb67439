"""Finding credentials in text, with Spark's built-in functions only.

Three kinds are known by their form: values assigned to names like ``password``
or ``token``, access key ids, and long hexadecimal runs. Others are known only by
looking random. For these, a window slides over every long unbroken string, and
the Shannon entropy of its characters is kept up to date by counts: the character
that enters and the one that leaves each change a single term. A string whose
entropy exceeds the limit for its character class is reported, unless it reads
like words or has an allow-listed form. Where a secret found by form covers part
of a string, what is left on either side is judged by itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{14,}"  # 18 characters or more
HEX = r"[0-9a-f]{16,}"
MIN_VALUE = 12
WINDOW = 20
PIECE = 256  # characters of a string looked at together, as reaching a character takes longer in long ones
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Bits per character a window must exceed, by the narrowest class that holds the string. The
# fewer characters a class has, the more of them repeat among 20: each limit lies just below
# what 99 of 100 random strings of 20 characters reach.
LIMITS = ((r"^[0-9]+$", 2.4), (r"^([0-9a-f-]+|[0-9A-F-]+)$", 2.8), (r"^([a-z_-]+|[A-Z_-]+)$", 3.1),
          (r"^([a-z0-9_-]+|[A-Z0-9_-]+)$", 3.3), (r"^[A-Za-z]+$", 3.5), (r"^[A-Za-z0-9]+$", 3.55),
          (r"", 3.6))
# Placeholders, UUIDs, and short words or numbers joined by marks are not secrets.
ALLOWED = (r"(?i:example|placeholder|changeme|xxxx|0000)"
           r"|^(?i:[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})$"
           r"|^(?!.*([A-Za-z]{17}|[a-z][A-Z]|[A-Z]{2}[a-z]))[A-Za-z/_=+-]+$"
           r"|^(?=.*[/_=+-])[0-9/_=+-]+$")
# Frequent pairs of letters in European languages: a sixth of all pairs, but most of those in words.
USUAL_PAIRS = (
    "ab ac ad ai al am an ar as at au be ca ce ch ci ck co ct da de di do ea ec ed ee ei el em en er "
    "es et fo ge ha he hi ho ic id ie il im in io ir is it ke la le li ll lo ly ma me mi mo na nc nd "
    "ne ng ni no ns nt ol om on or os ou pa pe po pr qu ra re ri ro rs rt sc se sh si so ss st ta te "
    "th ti to tr ue ui ul un ur us ut ve").split()
USUAL_PERCENT = 45
SPAN = "array<struct<start:int,end:int,kind:int,value:string>>"


def located(text: Column, pattern: str, kind: int) -> Column:
    """Matches of a pattern with their places, counted in characters.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the places.
    """
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    spans = F.aggregate(pairs, zero, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def uncovered(whole: Column, spans: Column) -> Column:
    """The parts of a span, at least a window long, that no other span covers."""
    def step(state: Column, s: Column) -> Column:
        size = s["start"] - state["at"]
        part = F.struct(state["at"].alias("start"), s["start"].alias("end"),
                        whole["kind"].alias("kind"),
                        F.substring(whole["value"], state["at"] - whole["start"] + 1, size).alias("value"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(size >= WINDOW, F.array_append(state["parts"], part))
                        .otherwise(state["parts"]).alias("parts"))

    over = F.filter(spans, lambda s: (s["start"] < whole["end"]) & (whole["start"] < s["end"]))
    close = F.array(F.struct(whole["end"].alias("start"), whole["end"].alias("end"),
                             whole["kind"].alias("kind"), F.lit("").alias("value")))
    zero = F.struct(whole["start"].alias("at"), F.array().cast(SPAN).alias("parts"))
    return F.aggregate(F.concat(F.array_sort(over), close), zero, step, lambda state: state["parts"])


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any window of a string.

    A long string is cut into pieces. Each also gets the start of the next one, so
    that every window lies in one of them.
    """
    cut = F.regexp_extract_all(value, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    pairs = F.arrays_zip(cut.alias("piece"), F.slice(cut, 2, F.greatest(F.size(cut), F.lit(1)))
                         .alias("next"))
    pieces = F.transform(pairs, lambda p: F.concat(
        p["piece"], F.substring(F.coalesce(p["next"], F.lit("")), 1, window - 1)))
    peaks = F.transform(pieces, lambda piece: piece_entropy(piece, window))
    return F.coalesce(F.array_max(peaks), F.lit(float("-inf")))


def piece_entropy(value: Column, window: int) -> Column:
    """The largest entropy of any window of a short string.

    The entropy of a window of w characters is log2(w) - s / w, where s adds
    n * log2(n) over the counts n of its characters.
    """
    def term(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def count(i: Column, at: Column) -> Column:
        """How often character ``at`` stands among the window's characters before ``i``."""
        start = F.greatest(i - window, F.lit(1))
        held = F.substring(value, start, i - start)
        return F.char_length(held) - F.char_length(
            F.replace(held, F.substring(value, at, F.lit(1)), F.lit("")))

    def step(state: Column, i: Column) -> Column:
        leaving = i - window
        out = F.when(leaving >= 1, count(i, leaving)).otherwise(0)
        same = F.substring(value, i, F.lit(1)) == F.substring(value, leaving, F.lit(1))
        into = count(i, i) - F.when((leaving >= 1) & same, 1).otherwise(0)
        total = (state["total"] - F.when(out > 0, term(out) - term(out - 1)).otherwise(0.0)
                 + term(into + 1) - term(into))
        return F.struct(total.alias("total"),
                        F.when(i >= window, F.least(state["least"], total))
                        .otherwise(state["least"]).alias("least"))

    zero = F.struct(F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(value)), zero, step,
                       lambda state: math.log2(window) - state["least"] / window)


def reads_like_words(value: Column) -> Column:
    """Whether a string is mostly letters, in pairs as words have them.

    Run-together words use as many different letters as random strings do, so
    entropy alone can't tell them apart.
    """
    pairs = F.regexp_count(value, F.lit("(?=[A-Za-z]{2})"))
    usual = F.regexp_count(value, F.lit(f"(?i)(?={'|'.join(USUAL_PAIRS)})"))
    return (2 * pairs >= F.char_length(value) - 1) & (100 * usual >= USUAL_PERCENT * pairs)


def looks_random(value: Column) -> Column:
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(LIMITS):
        limit = F.when(value.rlike(pattern), bits).otherwise(limit)
    return ~value.rlike(ALLOWED) & ~reads_like_words(value) & (peak_entropy(value) > limit)


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """Add ``secrets``: places of all secrets, as structs of start, end, kind and value.

    Places count characters from 0 with the end left out. ``kind`` is a position
    in ``KINDS``; spans are in order of start, then kind. A NULL or empty text
    has none. A column already named like the output is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(located(whole, ASSIGN, 0), lambda s: F.char_length(
        F.regexp_extract(s["value"], ASSIGN, 2)) >= MIN_VALUE)
    formed = docs.withColumn(spans, F.concat(assigned, located(whole, ACCESS, 1),
                                             located(whole, HEX, 2)))
    candidates = F.flatten(F.transform(located(whole, CANDIDATE, 3),
                                       lambda c: uncovered(c, F.col(spans))))
    random = F.filter(candidates, lambda c: looks_random(c["value"]))
    return formed.withColumn(spans, F.array_sort(F.concat(spans, random)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
