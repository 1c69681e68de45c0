"""Finds personal data by fixed formats, and more of it by the contexts it appears in.

Emails, IP addresses, card and phone numbers are found by format.  These and strings
shaped like random keys are the seeds of a search for identifiers without a fixed format.
The surroundings of a value are lexical patterns: a label ("password=", "token: "), the fixed
prefix of a long code, or the words before and after it.  Patterns and values form a graph
over the whole corpus: a pattern is as good as the share of its distinct values that are
known, a value as good as its best pattern.  Values of good patterns are personal data too,
whatever they look like, and lead to further patterns, until no more are found.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hirescope.llm.store import saved, small_batches
from hirescope.llm.words import mixed

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
# A pattern is trusted with this score and this many distinct known values.
MIN_SCORE = 0.8
MIN_SEEDS = 4
# Bytes of text whose words are hashed together.
HASHED_BYTES = 1 << 16
# Pairs of pattern and value that a task holds at once.
HELD_PAIRS = 200_000
# Hashes that a task looks for are marked in a table of this many bits, whatever their number;
# exact joins then drop what merely shares a mark.
SLOT_BITS = 20
# A pattern past its limit is looked at again once its known values are this many times as many.
LOOK_AGAIN = 2

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PUNCTUATION = str.maketrans("", "", " ().+-")

# The value is only looked at, so that labels inside it are found too.
_LABEL = re.compile(r"""(?<![A-Za-z0-9_-])([A-Za-z][A-Za-z0-9_-]{0,40})["']?[ ]?([=:])(?=[ ]?["']?([^\s"']+))""")
_CODE = re.compile(r"(?<![A-Za-z0-9])([A-Z]{4})[A-Z0-9]{12,}(?![A-Za-z0-9])")
_KEY = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_SWITCH = re.compile(r"(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]")

_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")


def _marked(characters: str) -> np.ndarray:
    """Which byte is one of these characters."""
    return np.isin(np.arange(256), list(characters.encode()))


# White space, punctuation around words, and the rest.
_SPACE = 1
_KINDS = (_marked(" \t\n\v\f\r") * np.uint8(_SPACE) + _marked("\"'.,;:!?()[]{}<>") * np.uint8(2)).tobytes()
_BEFORE_GAP, _AFTER_GAP = _marked("0123456789)"), _marked("0123456789(")
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Weights of the word hash: one for each byte, and powers of an odd number for its place.
_WEIGHTS = np.random.default_rng(11)
_CODES = _WEIGHTS.integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSES = (np.cumprod(np.array([1] + [number] * HASHED_BYTES, np.uint64))
                      for number in (_BASE, pow(_BASE, -1, 1 << 64)))
# The neighbours that make up each form of pattern, and their weights.
_NEIGHBOURS = ((-1, -1), (1, 1), (-2, -1), (-1, 1), (1, 2))
_FACTORS = _WEIGHTS.integers(1, 1 << 63, (len(_NEIGHBOURS), 2), np.uint64) | np.uint64(1)

_SPANS = "array<struct<start:int,kind:int,end:int>>"
_FOUND = (f"row_key long, base {_SPANS}, "
          "contexts array<struct<pattern:bigint,value:bigint,seed:int,start:int,end:int>>, "
          "around array<struct<pattern:bigint,value:bigint,seed:int>>")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Data of a fixed format as ``(start, kind, end)``, in order; the kind indexes ``KINDS``."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].translate(_PUNCTUATION)
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(m[0].translate(_PUNCTUATION)) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def looks_random(value: str) -> bool:
    """Whether a string is shaped like a key: long, with letters and digits well mixed."""
    return _KEY.fullmatch(value) is not None and len(_SWITCH.findall(value)) >= 4


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _value(text: str) -> int:
    """Hash of a value; groups of digits may be joined already."""
    letters = np.frombuffer(text.replace(" ", "_").encode(), np.uint8)
    return int(span_hashes(letters, np.zeros(1, np.int64), np.array([len(letters)]))[0])


def contexts(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int | None, int, int]]:
    """Values in labelled or prefixed contexts: pattern, value, seed kind, start, end."""
    known = {start: (kind, end) for start, kind, end in base}
    places = [(f"{m[1].lower()}{m[2]}", m.start(3), m.end(3)) for m in _LABEL.finditer(text)] if (
        "=" in text or ":" in text) else []
    places += [(f"{m[1]}*", m.start(), m.end()) for m in _CODE.finditer(text)]
    out = []
    for pattern, start, end in places:
        if start in known:
            seed, end = known[start]
        else:
            end = start + len(text[start:end].rstrip(".,;:!?)"))
            seed = len(BASE_KINDS) if looks_random(text[start:end]) else None
        if end > start:
            out.append((_hash(pattern), _value(text[start:end]), seed, start, end))
    return out


def span_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span, from ascending starts and ends.

    A span's hash is a sum over its bytes, each weighted by its place, so that running sums
    over a block of text give the hashes of all its words at once.
    """
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        base = starts[done]
        if ends[done] - base > HASHED_BYTES:
            out[done] = xxhash.xxh3_64_intdigest(letters[base:ends[done]].tobytes())
            done += 1
            continue
        last = int(np.searchsorted(ends, base + HASHED_BYTES, side="right"))
        part = letters[base:ends[last - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * _POWERS[:len(part)], out=sums[1:])
        first, end = starts[done:last] - base, ends[done:last] - base
        out[done:last] = (sums[end] - sums[first]) * _INVERSES[first]
        done = last
    return mixed(out).view(np.int64)


def _runs(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    turns = np.flatnonzero(np.diff(wanted, prepend=False, append=False))
    return turns[::2].copy(), turns[1::2].copy()


class Words:
    """The words of a text, without the punctuation around them.

    A word is a run of characters other than ASCII white space; numbers written in groups
    count as one.  ``starts`` and ``ends`` are places in the UTF-8 bytes ``letters``.
    """

    def __init__(self, text: str | None) -> None:
        data = (text or "").encode()
        letters = np.frombuffer(data, np.uint8)
        kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
        gaps = np.flatnonzero(letters[1:-1] == 32) + 1
        gaps = gaps[_BEFORE_GAP[letters[gaps - 1]] & _AFTER_GAP[letters[gaps + 1]]]
        if len(gaps):
            letters, kinds = letters.copy(), kinds.copy()
            letters[gaps], kinds[gaps] = ord("_"), 0
        first, last = _runs(kinds != _SPACE)
        bare_first, bare_last = _runs(kinds == 0)
        # The first and the last run of a word that hold more than punctuation.
        start, end = np.searchsorted(bare_first, first), np.searchsorted(bare_last, last, side="right")
        self.bare = end > start
        self.letters = letters
        self.starts, self.ends = first, last
        self.starts[self.bare] = bare_first[start[self.bare]]
        self.ends[self.bare] = bare_last[end[self.bare] - 1]

    def values(self, at: np.ndarray | None = None) -> np.ndarray:
        """Hash of each word as a value, or of those at some ascending positions."""
        at = slice(None) if at is None else at
        return span_hashes(self.letters, self.starts[at], self.ends[at])

    def patterns(self) -> np.ndarray:
        """Patterns of each word: the words next to it, alone and in pairs, in any case.

        A pattern that would reach beyond the text is 0.
        """
        n = len(self.starts)
        near = np.zeros(n + 4, np.uint64)
        near[2:n + 2] = span_hashes(_LOWER[self.letters], self.starts, self.ends).view(np.uint64)
        out = np.zeros((len(_NEIGHBOURS), n), np.uint64)
        for form, (a, b) in enumerate(_NEIGHBOURS):
            whole = slice(max(0, -min(a, b)), max(0, n - max(0, a, b)))
            out[form, whole] = mixed(near[2 + a:n + 2 + a] * _FACTORS[form, 0]
                                     + near[2 + b:n + 2 + b] * _FACTORS[form, 1])[whole]
        return out.view(np.int64)


def seed_surroundings(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Patterns of words around each seed: pattern, value, seed kind."""
    seeds = {_value(m[0]): len(BASE_KINDS) for m in _RANDOM.finditer(text) if looks_random(m[0])}
    seeds |= {_value(text[start:end]): kind for start, kind, end in base}
    if not seeds:
        return []
    words = Words(text)
    values, patterns = words.values(), words.patterns()
    return [(int(pattern), int(values[at]), seeds[int(values[at])])
            for at in np.flatnonzero(np.isin(values, np.fromiter(seeds, np.int64)))
            for pattern in patterns[:, at] if pattern]


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text in zip(batch["row_key"], batch["text"]):
            base = base_spans(text or "")
            rows.append((key, [dict(zip(("start", "kind", "end"), s)) for s in base],
                         [dict(zip(("pattern", "value", "seed", "start", "end"), c))
                          for c in contexts(text or "", base)],
                         [dict(zip(("pattern", "value", "seed"), c)) for c in seed_surroundings(text or "", base)]))
        yield pd.DataFrame(rows, columns=["row_key", "base", "contexts", "around"])


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def slot_limits(wanted: DataFrame, column: str) -> Broadcast:
    """For each slot the highest ``limit`` among the hashes of a column that fall into it, or 0."""
    slots = (wanted.groupBy(F.shiftrightunsigned(F.col(column), 64 - SLOT_BITS).cast("int").alias("slot"))
             .agg(F.least(F.max("limit"), F.lit((1 << 31) - 1)).cast("int").alias("limit")).toPandas())
    limits = np.zeros(1 << SLOT_BITS, np.int32)
    limits[slots["slot"]] = slots["limit"]
    return wanted.sparkSession.sparkContext.broadcast(limits)


def _patterns_around(wanted: Broadcast) -> Callable:
    """The patterns of each wanted value."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for text in batch["text"]:
                words = Words(text)
                values = words.values()
                at = np.flatnonzero(wanted.value[_slot(values)])
                if len(at):
                    patterns = words.patterns()[:, at]
                    found.append(np.stack([patterns.ravel(), np.tile(values[at], len(patterns))]))
            pairs = np.concatenate(found, axis=1)
            yield pd.DataFrame({"pattern": pairs[0], "value": pairs[1]})

    return scan


def distinct_pairs(pairs: np.ndarray) -> np.ndarray:
    """The distinct columns of two rows of numbers, in order."""
    pairs = pairs[:, np.lexsort(pairs[::-1])]
    new = np.ones(pairs.shape[1], bool)
    new[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)
    return pairs[:, new]


def _values_of(limits: Broadcast) -> Callable:
    """The distinct values of each wanted pattern.

    Most patterns around a known value are common ones, with far too many other values to be
    trusted.  Once a task has seen more values of a pattern than its limit, it says so in one
    row and passes the pattern over.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The latest pattern past its limit in each slot.
        passed = np.zeros(1 << SLOT_BITS, np.int64)
        parts, size, held = [], 0, np.zeros((2, 0), np.int64)

        def settled(final: bool) -> pd.DataFrame:
            nonlocal parts, size, held
            pairs = distinct_pairs(np.concatenate([held, *parts], axis=1))
            patterns, kind, counts = np.unique(pairs[0], return_inverse=True, return_counts=True)
            over = counts > limits.value[_slot(patterns)]
            passed[_slot(patterns[over])] = patterns[over]
            parts, size, held = [], 0, pairs[:, ~over[kind]]
            given = held if final or held.shape[1] > HELD_PAIRS else held[:, :0]
            if given is held:
                held = held[:, :0]
            return pd.DataFrame({"pattern": np.concatenate([given[0], patterns[over]]),
                                 "value": np.concatenate([given[1], np.zeros(over.sum(), np.int64)]),
                                 "over": np.arange(given.shape[1] + over.sum()) >= given.shape[1]})

        for batch in batches:
            for text in batch["text"]:
                words = Words(text)
                patterns = words.patterns()
                slots = _slot(patterns)
                at, form = np.nonzero(((limits.value[slots] > 0) & (passed[slots] != patterns)).T)
                if len(at):
                    parts.append(np.stack([patterns[form, at], words.values(at)]))
                    size += len(at)
                if size > HELD_PAIRS:
                    yield settled(False)
        yield settled(True)

    return scan


def _places(wanted: Broadcast) -> Callable:
    """Where the values of wanted patterns stand."""
    names = ("row_key", "pattern", "start", "end")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["row_key"], batch["text"]):
                words = Words(text)
                patterns = words.patterns()
                form, at = np.nonzero((wanted.value[_slot(patterns)] > 0) & (patterns != 0) & words.bare)
                if len(at):
                    # Places in code points: bytes that continue a character do not count.
                    points = np.concatenate([[0], np.cumsum((words.letters & 0xC0) != 0x80)])
                    rows += zip([key] * len(at), patterns[form, at].tolist(), points[words.starts[at]].tolist(),
                                points[words.ends[at]].tolist())
            yield pd.DataFrame(rows, columns=names)

    return scan


def trusted_patterns(edges: DataFrame, min_score: float = MIN_SCORE,
                     min_seeds: int = MIN_SEEDS) -> tuple[DataFrame, DataFrame]:
    """Patterns that nearly always hold personal data, and all values known in the end.

    ``edges`` has distinct pairs of ``pattern`` and ``value`` with the ``seed`` kind of the
    value, or null.  Values of trusted patterns support further patterns, until no pattern is
    added.  Returns ``(of_pattern, trust, kind)`` and ``(value, score, kind)``.
    """
    shaped = edges.where("seed is not null").groupBy("value").agg(
        F.lit(1.0).alias("score"), F.max("seed").alias("kind"))
    values, before = saved(shaped, "known-values"), 0
    while True:
        kinds = edges.join(values, "value", "left").groupBy("pattern", "kind").agg(
            F.count("*").alias("n"), F.sum(F.coalesce("score", F.lit(0.0))).alias("score"))
        known = F.col("kind").isNotNull()
        patterns = saved(
            kinds.groupBy(F.col("pattern").alias("of_pattern"))
            .agg((F.sum("score") / F.sum("n")).alias("trust"), F.sum(F.when(known, F.col("n"))).alias("support"),
                 F.max(F.when(known, F.struct("n", "kind")))["kind"].alias("kind"))
            .where((F.col("trust") >= min_score) & (F.col("support") >= min_seeds)).drop("support"),
            "trusted-patterns")
        count = patterns.count()
        if count == before:
            return patterns, values
        before = count
        found = edges.join(patterns, F.col("pattern") == F.col("of_pattern")).select(
            "value", F.col("trust").alias("score"), "kind")
        values = saved(shaped.union(found).groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best"))
                       .select("value", "best.*"), "known-values")


def _word_patterns(texts: DataFrame, found: DataFrame, labelled: DataFrame,
                   min_score: float = MIN_SCORE, min_seeds: int = MIN_SEEDS) -> DataFrame:
    """Trusted patterns, once those of words around known values are in the graph too.

    A pattern with k known values cannot be trusted if it has more than k / ``min_score`` values
    in all, which spares gathering the values of common ones.  When more values become known,
    the limits rise, and patterns that may now be within theirs are looked at again.
    """
    texts = texts.select("text")
    around = saved(found.select(F.explode("around").alias("a")).select("a.*")
                   .groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "seed-surroundings")
    shaped = saved(around.groupBy("value").agg(F.max("seed").alias("seed")), "seed-values")
    edges, support, looked_up = labelled, around.select("pattern", "value"), shaped.select("value")
    scanned = None
    while True:
        patterns, values = trusted_patterns(edges, min_score, min_seeds)
        fresh = saved(values.select("value").join(looked_up, "value", "left_anti"), "new-values")
        if fresh.isEmpty():
            if scanned is not None:
                return patterns
        else:
            marks = slot_limits(fresh.withColumn("limit", F.lit(1)), "value")
            near = texts.mapInPandas(_patterns_around(marks), "pattern long, value long").where("pattern != 0")
            support = saved(support.union(near.join(fresh, "value").select("pattern", "value")).distinct(),
                            "known-surroundings")
            looked_up = looked_up.union(fresh)
        known = support.groupBy("pattern").count().where(F.col("count") >= min_seeds)
        if scanned is not None:
            seen = scanned.groupBy(F.col("pattern").alias("of_pattern")).agg(F.max("limit").alias("seen"))
            known = (known.join(seen, F.col("pattern") == F.col("of_pattern"), "left")
                     .where(F.col("seen").isNull() | (F.col("count") > min_score * F.col("seen"))))
        wanted = saved(known.select("pattern", F.ceil(LOOK_AGAIN * F.col("count") / min_score).alias("limit")),
                       "new-patterns")
        if wanted.isEmpty():
            return patterns
        more = saved(texts.mapInPandas(_values_of(slot_limits(wanted, "pattern")),
                                       "pattern long, value long, over boolean")
                     .join(wanted, "pattern").distinct(), "pattern-values")
        over = saved(more.where("over").select("pattern", "limit").distinct(), "common-patterns")
        complete = more.join(over.select("pattern"), "pattern", "left_anti")
        edges = edges.union(complete.join(shaped, "value", "left").select("pattern", "value", "seed"))
        # A pattern whose values are all known needs no further look.
        whole = wanted.join(over.select("pattern"), "pattern", "left_anti").select(
            "pattern", F.lit((1 << 62)).alias("limit"))
        scanned = over.union(whole) if scanned is None else scanned.union(over).union(whole)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def _row_key(text: str, key: str) -> Column:
    return F.xxhash64(F.col(key), F.col(text), F.length(text))


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Personal data of every document.

    Returns, for every input row, ``key``, ``row_key``, ``base`` (what was found by format)
    and ``spans`` (all that was found), as arrays of ``start, kind, end`` in order of start
    and kind.  Positions count code points, the end is exclusive, and kinds index ``KINDS``.
    Values found by context never overlap those found by format.  Null and empty texts hold
    nothing; other columns are ignored.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), _row_key(text, key).alias("row_key"))
    found = saved(rows.select("row_key", "text").mapInPandas(_find, _FOUND).dropDuplicates(["row_key"]),
                  "personal-data")
    seen = found.select("row_key", F.explode("contexts").alias("context")).select("row_key", "context.*")
    labelled = saved(seen.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "label-values")
    patterns = _word_patterns(rows, found, labelled)
    marks = slot_limits(patterns.withColumn("limit", F.lit(1)), "of_pattern")
    places = rows.select("row_key", "text").mapInPandas(
        _places(marks), "row_key long, pattern long, start int, end int")
    more = (seen.select("row_key", "pattern", "start", "end").union(places.select("row_key", "pattern", "start", "end"))
            .join(patterns, F.col("pattern") == F.col("of_pattern"))
            .groupBy("row_key", "start", "end").agg(F.max(F.struct("trust", "kind"))["kind"].alias("kind"))
            .groupBy(F.col("row_key").alias("of_row"))
            .agg(F.collect_list(F.struct("start", "kind", "end")).alias("more")))
    more = F.coalesce("more", F.array().cast(_SPANS)), more
    clear = F.filter(more[0], lambda m: ~F.exists(
        F.col("base"), lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    outer = F.filter(clear, lambda m: ~F.exists(clear, lambda o: (o["start"] <= m["start"]) & (m["end"] <= o["end"]) & (
        o["end"] - o["start"] > m["end"] - m["start"])))
    spans = F.sort_array(F.concat("base", outer))
    more = more[1]
    complete = found.join(more, F.col("row_key") == F.col("of_row"), "left").select(
        F.col("row_key").alias("of_row"), "base", spans.alias("spans"))
    return (rows.select(F.col("key").alias(key), "row_key")
            .join(complete, F.col("row_key") == F.col("of_row")).drop("of_row"))


@F.pandas_udf(StringType())
def _masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def mask(text: str | None, found: list) -> str | None:
        parts, done = [], 0
        for span in found:
            if span["end"] <= done:
                continue
            parts += [text[done:span["start"]], f"<{KINDS[span['kind']].upper()}>"]
            done = span["end"]
        return text if not parts else "".join(parts) + text[done:]

    return pd.Series([mask(*pair) for pair in zip(texts, spans)], dtype=object)


def mask_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """All documents with their columns; personal data is replaced by its kind, as in ``<EMAIL>``."""
    spans = (find_personal_data(docs, text, key).where(F.size("spans") > 0)
             .select("row_key", "spans").dropDuplicates(["row_key"]))
    rows = docs.select(F.struct(*docs.columns).alias("row"), _row_key(text, key).alias("row_key"))
    masked = _masked(F.col("row").getField(text), F.coalesce("spans", F.array().cast(_SPANS)))
    return (rows.join(spans, "row_key", "left")
            .withColumn("row", F.col("row").withField(text, masked)).select("row.*"))


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
