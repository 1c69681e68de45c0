"""The filter audit equals applying every order of the filters to the documents."""

import re
from itertools import permutations
from math import factorial

import pytest

from hirescope.llm.filter_audit import audit_filters, failed_text_filters, lattice_edges, run_filter_audit


def failures(docs):
    """Filters that each document fails, by plain Python."""
    smallest = {}
    for key, text, _ in docs:
        if key is not None:
            smallest[text or ""] = min(key, smallest.get(text or "", key))
    for key, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = text in smallest and (key is None or smallest[text] < key)
        yield key, part or "", {name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search("[#$%&*|]", text) is not None, "E": copy}.items() if fails}


def audit(docs, labels):
    """Every step of every order, by applying the filters one after another."""
    judged = list(failures(docs))
    out = {}
    for part in {p for _, p, _ in judged}:
        rows = [(labels.get(key, (0, 0)), failed) for key, p, failed in judged if p == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                fails = [row for row in rows if name in row[1]]
                left = [row for row in left if name not in row[1]]
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(fails) - len(gone), sum(f == {name} for _, f in fails),
                    sum(label[0] == 1 for label, _ in gone), sum(label[1] == 1 for label, _ in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def documents():
    # Texts made up for the test: one for each way to fail, and copies across parts.
    plain = " ".join(f"word{i}" for i in range(220))
    texts = [plain, plain + " #", plain.upper(), "the " * 300, "", None, " \t\n", "a b", plain, plain + " #",
             "x|" * 150, "É" * 30 + " é", "THE CAT " * 150, plain + "\x85"]
    rows = [(i * 5 % 17, text, ["web", None, "", "books"][i % 4]) for i, text in enumerate(texts)]
    return rows + [(None, plain, "web"), (None, "alone", "web"), rows[3]]


def test_audit_equals_applying_every_order(spark, tmp_path):
    docs = documents()
    labels = {key: (key % 2, key % 3 == 0) for key, _, _ in docs if key is not None and key != 5}
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, q, int(t)) for k, (q, t) in labels.items()], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    found = run_filter_audit(spark, str(tmp_path))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                             "good_lost", "toxic_lost", "shapley"]
    assert {tuple(row[:3]): list(row[3:]) for row in found.collect()} == audit(docs, labels)


def test_paths_through_the_lattice():
    edges = lattice_edges(4)
    assert len(edges) == 4 * 2 ** 3
    for before, f, orders in edges:
        size = before.bit_count()
        assert orders == factorial(size) * factorial(3 - size)
    # Every order applies each filter exactly once.
    assert all(sum(o for _, g, o in edges if g == f) == factorial(4) for f in range(4))


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    flags = failed_text_filters(empty)
    assert audit_filters(flags, ["short", "copy"]).count() == 0
    clashing = spark.createDataFrame([("p", True, None, 1, 2)], "part string, x boolean, y boolean, before int, filter int")
    rows = audit_filters(clashing, ["x", "y"]).collect()
    assert {(r.filter_order, r.step, r.kept, r.removed) for r in rows} == {
        ("xy", 1, 0, 1), ("xy", 2, 0, 0), ("yx", 1, 1, 0), ("yx", 2, 0, 1)}
    with pytest.raises(ValueError):
        audit_filters(clashing, [])
