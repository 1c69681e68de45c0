"""Quality rules, near-duplicates, personal data and source mix against plain Python."""

import random
import re

import pytest

from hirescope.llm.minhash import near_duplicates, without_near_duplicates
from hirescope.llm.mixing import mix_sources, mixed_documents
from hirescope.llm.pii import KINDS, base_spans, find_personal_data, mask_personal_data
from hirescope.llm.quality import clean_documents, judge_documents

SCHEMA = "doc_id long, text string, source string, kept string, row int"
WORDS = [f"w{i}" for i in range(400)]


def table(spark, rows):
    """Documents with two more columns, whose names the operators also use."""
    return spark.createDataFrame([(i, t, s, "mine", 7) for i, t, s in rows], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    base = prose(rng, 120).split()
    rows = [(0, " ".join(base), "a")]
    for i in range(1, 330):  # one large group of near copies, some too far from each other
        copy = list(base)
        for _ in range(rng.randrange(0, 14)):
            copy[rng.randrange(120)] = rng.choice(WORDS)
        rows.append((i, " ".join(copy), "a"))
    rows += [(1000 + i, prose(rng, 40), "b") for i in range(50)]
    rows += [(2000, None, "a"), (2001, "", "a"), (2002, " \n", None), (2003, "One", "a"), (2004, "one", "a"),
             (2005, "é One", "a"), (5, rows[5][1], "a")]
    sets = {}
    for i, text, _ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words)} if len(words) == 1 else set(zip(words, words[1:]))
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    found = near_duplicates(table(spark, rows), width=2).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), find(row.doc_id))
        assert row.kept == (row.doc_id == row.component_id)


def test_one_document_of_each_group_stays_whole(spark):
    text = prose(random.Random(2), 50)
    docs = table(spark, [(3, text, "a"), (1, text, "b"), (2, None, "a"), (None, text, "a")])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {1, 2, None}


def test_repeated_rows_and_rows_without_a_key_stay_once(spark):
    rng = random.Random(7)
    text, other, third = (prose(rng, 80) for _ in range(3))
    docs = table(spark, [(1, text, "a"), (1, text, "a"), (2, text, "a"), (1, other, "a"),
                         (None, third, "a"), (None, third, "a"), (None, third + " end", "a")])
    kept = sorted((str(row.doc_id), row.text[:80]) for row in without_near_duplicates(docs).collect())
    assert kept == sorted([("1", text[:80]), ("1", other[:80]), ("None", third[:80])])


def test_common_lines_go_and_depleted_documents_are_rejected(spark):
    rng = random.Random(3)
    menu = "home news sport weather 12 about imprint contact privacy terms of use"
    rows = [(i, f"{prose(rng, 40)}\n{menu}", "site") for i in range(30)]
    rows += [(100 + i, prose(rng, 40), "site") for i in range(10)]
    copied = prose(rng, 30)
    rows += [(200 + i, copied, "site") for i in range(40)]       # copies are no boilerplate
    rows += [(300, f"{menu.replace('12', '99')}\nlast word", "site"), (301, f"{menu}\nlast word", "other"),
             (302, None, None), (303, "", "site"), (304, "a b c d e " * 9, "site"), (100, rows[30][1], "site")]
    docs = table(spark, rows)
    verdicts = judge_documents(docs)
    assert verdicts.count() == len(rows)
    rejected = {row.doc_id for row in verdicts.where("not kept").collect()}
    assert rejected == {300, 302, 303, 304}
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    texts = {row.doc_id: row.text for row in cleaned.collect()}
    assert texts[0] == rows[0][1].split("\n")[0] and menu in texts[301] and texts[200] == copied


def test_pages_that_are_mostly_one_menu_are_told_apart(spark):
    rng = random.Random(5)
    menu = prose(rng, 100)
    docs = table(spark, [(i, f"{menu}\n{prose(rng, 10)}", "site") for i in range(100)])
    verdicts = judge_documents(docs).collect()
    assert {(row.removed_words, row.kept) for row in verdicts} == {(100, False)}


def test_rare_lines_of_a_large_host_stay(spark):
    rng = random.Random(6)
    letters = str.maketrans("0123456789", "abcdefghij")  # texts that differ in digits only count as one
    rows = [(i, prose(rng, 12).translate(letters) + ("\nall rights reserved" if i < 120 else ""), "site")
            for i in range(3000)]
    assert judge_documents(table(spark, rows)).where("removed_words > 0 or not kept").count() == 0


def test_word_figures(spark):
    text = "a b c d e x\r\na b c d e\n\n#é\x85é|\n#é\x85é|"
    row = judge_documents(table(spark, [(1, text, "s")])).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (13, 21, 4, 1, 10)


# Invented addresses, numbers and keys.
TEXTS = ["mail a.b@c.example.org, or a@b@c.de now", "ip 10.0.0.255 not 10.0.0.256 or 1.2.3.4.5.6.7.8",
         "card 4111 1111-1111 1111 but 4111 1111 1111 1112", "call +1 (853) 555-7168. or +12",
         "é password=b7db7aa4a5fcc78305 end", "password=88395838205801c04", None, "", "level: 5 is fine"]


def test_addresses_with_many_leading_zeros():
    zeros = "0" * 5000
    assert base_spans(f"{zeros}.1.2.{zeros}7") == [(0, 1, 10006)]


def test_fixed_formats():
    found = [[(KINDS[k], text[a:b]) for a, k, b in base_spans(text)] for text in TEXTS[:4]]
    assert found == [
        [("email", "a.b@c.example.org"), ("email", "b@c.de")],
        [("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
        [("card", "4111 1111-1111 1111")], [("phone", "+1 (853) 555-7168")]]


def test_contexts_reveal_values_without_a_format(spark):
    rng = random.Random(4)
    rows = [(i, text, "s") for i, text in enumerate(TEXTS)]
    rows += [(100 + i, f"x password={''.join(rng.choice('a1b2c3d4') for _ in range(18))} y", "s") for i in range(40)]
    rows += [(200, "my password=unshaped here", "s"), (0, TEXTS[0], "s")]
    rows += [(300 + i, f"level: {w}", "s") for i, w in enumerate(WORDS[:20])]
    docs = table(spark, rows)
    found = {row.doc_id: row for row in find_personal_data(docs).collect()}
    assert [KINDS[s.kind] for s in found[200].spans] == ["secret"] and not found[200].base
    assert not found[8].spans and not found[300].spans and not found[6].spans
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == len(rows)
    texts = {row.doc_id: row.text for row in masked.collect()}
    assert texts[5] == "password=<SECRET>" and texts[3] == "call <PHONE>. or +12" and texts[6] is None


def test_values_lead_to_further_contexts(spark):
    rng = random.Random(8)  # all keys, names and numbers here are invented
    keys = ["".join(rng.choice("a1b2c3d4") for _ in range(18)) for _ in range(240)]
    plain = [f"plain{word}" for word in "abcdefghij"]
    rows = [(i, f"password={value}", "s") for i, value in enumerate(keys[:200] + plain)]
    rows += [(300 + i, f"passwd: {value}", "s") for i, value in enumerate([*plain, "unseen"])]
    rows += [(400 + i, f"{prose(rng, 5)} passport number {value} {prose(rng, 5)}", "s")
             for i, value in enumerate([*keys[200:], "X1234567"])]
    rows += [(500, '{"passwd": "unseen"}', "s"), (501, "config: password=inner", "s")]
    texts = {i: text for i, text, _ in rows}
    found = {row.doc_id: [texts[row.doc_id][s.start:s.end] for s in row.spans]
             for row in find_personal_data(table(spark, rows)).where("doc_id >= 300").collect()}
    assert found[310] == found[500] == ["unseen"]
    assert found[440] == ["X1234567"] and found[501] == ["inner"]


@pytest.mark.parametrize("documents", [1, 400])
def test_mix_reaches_its_targets(spark, documents):
    rng = random.Random(5)
    rows = [(1000 * k + i, " ".join("x" * rng.randrange(1, 90)), source)
            for k, source in enumerate(["a", "b", "c", "d", None]) for i in range(documents * (1 + k % 2))]
    rows += [(9000, None, "a"), (9001, " ", "e")]
    docs = table(spark, rows)
    mix = mix_sources(docs).collect()
    assert sorted(row.doc_id for row in mix) == sorted(i for i, *_ in rows)
    source = {i: s for i, _, s in rows}
    sizes = {i: len(re.findall(r"x", t or "")) for i, t, _ in rows}
    weights = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1]))
    room = {s: 2 * sum(n for i, n in sizes.items() if source[i] == s) for s in weights}
    target, free = dict.fromkeys(weights, 0.0), set(weights)
    left = 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * level > room[s]}
        for s in full or free:
            target[s] = room[s] if full else weights[s] * level
            left -= target[s]
        free -= full or free
    for s in weights:
        taken = sum(row.taken for row in mix if source[row.doc_id] == s)
        assert abs(taken - target[s]) <= 90
        assert all(row.target == pytest.approx(target[s]) for row in mix if source[row.doc_id] == s)
    assert all(row.size == sizes[row.doc_id] and row.taken in (0, row.size, 2 * row.size) for row in mix)
    assert sorted(map(str, mix_sources(docs).collect())) == sorted(map(str, mix))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(row.copies for row in mix)


def test_empty_tables(spark):
    docs = table(spark, [])
    for job in (near_duplicates, judge_documents, find_personal_data, mix_sources, clean_documents,
                without_near_duplicates, mask_personal_data, mixed_documents):
        assert job(docs).count() == 0
