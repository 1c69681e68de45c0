"""Patterns of words that are trusted equal those of a plain search over all patterns and values."""

import random

import numpy as np

from hirescope.llm.pii import (
    HASHED_BYTES, _FOUND, Words, _find, _value, _values_of, _word_patterns, distinct_pairs, looks_random, slot_limits)


def made_up_key(rng):
    return "".join(rng.choice("abcdef") + rng.choice("123456789") for _ in range(9))


def made_up_texts():
    """Invented texts: some contexts hold keys only, some also plain words, most nothing of the kind."""
    rng = random.Random(8)
    names = ["".join(rng.choices("ghijklm", k=6)) for _ in range(60)]
    texts = []
    for _ in range(500):
        value = made_up_key(rng) if rng.random() < 0.5 else rng.choice(names)
        before = rng.choice(["grant code", "login word"]) if value not in names or rng.random() < 0.2 else "the"
        if value in names[:8]:
            before = "badge word"
        filler = " ".join(rng.choices(names[20:], k=rng.randint(3, 12)))
        texts.append(f"{filler} {before} {value} {rng.choice(['now', 'then', filler[:5]])} {filler[::-1]}")
    # Values of a good context lead on to a second one that holds no keys.
    texts += [f"use grant code secret{i} soon" for i in range(3)]
    texts += [f"old pass phrase secret{i} gone" for i in range(3)] + ["old pass phrase " + made_up_key(rng) + " gone"]
    return texts + [None, "", "one"]


def plain_search(texts):
    pairs = {}
    known = {}
    for text in texts:
        words = Words(text)
        values, patterns = words.values().tolist(), words.patterns()
        known |= {v: 1.0 for v, word in zip(values, (text or "").split()) if looks_random(word)}
        for row in patterns.tolist():
            for pattern, value in zip(row, values):
                if pattern:
                    pairs.setdefault(pattern, set()).add(value)
    shaped, trusted = dict(known), {}
    while True:
        now = {}
        for pattern, values in pairs.items():
            held = [known[v] for v in values if v in known]
            if len(held) >= 4 and sum(held) / len(values) >= 0.8:
                now[pattern] = sum(held) / len(values)
        if now.keys() == trusted.keys():
            return set(now)
        trusted, known = now, dict(shaped)
        for pattern, trust in now.items():
            for value in pairs[pattern]:
                known[value] = max(known.get(value, 0), trust)


def test_trusted_patterns_equal_a_plain_search(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "row_key long, text string").repartition(5)
    found = rows.mapInPandas(_find, _FOUND)
    labelled = spark.createDataFrame([], "pattern long, value long, seed int")
    patterns = {row.of_pattern for row in _word_patterns(rows, found, labelled).collect()}
    assert patterns == plain_search(texts)
    assert len(patterns) > 5


def test_common_patterns_are_passed_over(spark):
    texts = [f"the {i} of" for i in range(3000)] + ["my 7 cats", "my 8 cats"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    common, rare = (int(Words(t).patterns()[0, 1]) for t in (texts[0], texts[-1]))
    wanted = spark.createDataFrame([(common, 10), (rare, 10)], "pattern long, limit long")
    pairs = rows.mapInPandas(_values_of(slot_limits(wanted, "pattern")), "pattern long, value long, over boolean")
    counts = {(r.pattern, r.over): r["count"] for r in pairs.groupBy("pattern", "over").count().collect()}
    assert counts == {(common, True): 3, (rare, False): 2}


def test_distinct_pairs():
    pairs = np.random.default_rng(0).integers(-3, 3, (2, 200))
    assert set(map(tuple, distinct_pairs(pairs).T.tolist())) == set(map(tuple, pairs.T.tolist()))
    assert distinct_pairs(pairs).shape[1] == len(set(map(tuple, pairs.T.tolist())))
    assert distinct_pairs(pairs[:, :0]).shape == (2, 0)


def test_words_and_their_hashes():
    text = "  Call (020) 7946 0018, “Übér” now!!\t-- x\x85y 12 34 a " + "z" * (HASHED_BYTES + 5) + " b " * 40_000 + "...end."
    words = Words(text)
    data = words.letters.tobytes()
    found = [data[a:b].decode() for a, b in zip(words.starts, words.ends)]
    assert found[:9] == ["Call", "020)_7946_0018", "“Übér”", "now", "--", "x\x85y", "12_34", "a", "z" * (HASHED_BYTES + 5)]
    assert len(found) == 40_010 and found[-1] == "end"
    assert words.values().tolist() == [_value(word) for word in found]
    assert len(set(words.values().tolist())) == len(set(found))
    assert words.values(np.array([0, 3, 8])).tolist() == [_value(found[i]) for i in (0, 3, 8)]
    # Patterns ignore case and do not reach beyond the text.
    patterns = words.patterns()
    assert (Words(text.lower().replace("Ü", "ü")).patterns()[:, 5] == patterns[:, 5]).all()
    assert (patterns[:, [0, 1, -2, -1]] == 0).tolist() == [
        [True, False, False, False], [False, False, False, True], [True, True, False, False],
        [True, False, False, True], [False, False, True, True]]
    for short in ("", None, " ", "a", "a b"):
        assert Words(short).patterns().shape == (5, len((short or "").split()))
