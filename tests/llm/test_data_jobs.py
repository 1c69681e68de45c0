"""Tokens, embeddings, shards, URLs and archives: round trips and brute force."""

import io
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirescope.llm import token_files
from hirescope.llm.bpe import decode_documents, default_tokenizer, encode_documents
from hirescope.llm.embeddings import link_embeddings
from hirescope.llm.sharding import assign_shards
from hirescope.llm.token_files import TOKENIZER_FILE, pack, read_token_files, unpack, write_token_files
from hirescope.llm.url_model import judge_urls
from hirescope.llm.warc import read_archives, record_bytes, records_in_range, write_archives

TEXTS = [None, "", "Hello  world, it's 3.14!\n\n", "<|endoftext|>a<|ENDOFTEXT|> ", "日本語 é é ΣΑΣ 😀\x00",
         "a" * 5000, " \t ", "the the The THE,the", "x\x85y\x1cz"]


def test_bpe_equals_the_tokenizers_library(spark):
    path = default_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(1, "")], "doc_id long, text string")
    encoded = encode_documents(docs, path)
    assert encoded.count() == len(TEXTS) + 1
    for row in decode_documents(encoded, path).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), path).count() == 0


def test_packed_values_come_back():
    for values in ([], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1, 3]):
        values = np.array(values, "<u4")
        assert unpack(*pack(values), len(values)).tolist() == values.tolist()


def test_records_of_token_files_are_packed_once(spark, monkeypatch):
    packed = spark.sparkContext.accumulator(0)
    pack_rows = token_files._packed

    def counted(*args):
        def run(batches):
            for batch in pack_rows(*args)(batches):
                packed.add(len(batch))
                yield batch
        return run

    monkeypatch.setattr(token_files, "_packed", counted)
    docs = spark.range(500).selectExpr("id as doc_id", "concat('text ', id) as text")
    files, _ = write_token_files(docs, default_tokenizer(TOKENIZER_FILE))
    assert packed.value == 500
    assert files.count() > 1


def test_token_files_hold_every_document_in_order(spark):
    path = default_tokenizer(TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    rows = [(i * 7 % 9, text) for i, text in enumerate(TEXTS)] + [(None, "no key")]
    files, tokens = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path)
    found = sorted(read_token_files(files, tokens).collect(), key=lambda row: row.start)
    start = 0
    for row, (key, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (key, start, ids)
        start += len(ids)
    files, tokens = write_token_files(spark.createDataFrame([], "doc_id long, text string"), path)
    assert read_token_files(files, tokens).count() == 0


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_words_of_every_kind_are_encoded_as_the_library_does(spark, name):
    path = default_tokenizer(name)
    library = Tokenizer.from_file(path)
    texts = ["Straße ÉTÉ été ñandú ça: œuvre e\u0301a ªb º", "don't we'll 3x4 x3 a1b2 naïve-té (foo)bar", "ÿ÷ß ẞ İstanbul ŉ",
             "The quick brown fox jumps over LAZY dogs.", *filter(None, TEXTS)]
    files, tokens = write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    for row in read_token_files(files, tokens).collect():
        want = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == [*want, 1]


def test_every_file_and_split_has_a_reader_of_its_own(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "repeat(concat('word', id, ' '), 300) as text").repartition(8)
    files, tokens = write_token_files(docs, default_tokenizer(TOKENIZER_FILE))
    files = files.union(files).union(files)
    assert read_token_files(files, tokens).rdd.getNumPartitions() == files.count() >= 3
    pages = docs.selectExpr("doc_id as page_id", "'http://a.test' as url", "sha2(text, 512) || text as html")
    archives = write_archives(pages)
    splits = sum(-(-row["size"] // 5000) for row in archives.collect())
    assert splits > archives.count()
    assert read_archives(archives, 5000).rdd.getNumPartitions() == splits


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centre = rng.standard_normal(24)
    vectors = [centre + rng.standard_normal(24) * rng.uniform(0.05, 0.25) for _ in range(300)]
    vectors += list(rng.standard_normal((100, 24)))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] + [1.0] * 23, 1), (903, rows[0][1], None),
           (904, [None] + [1.0] * 23, 0), (905, [], 0), (906, [1.0, 2.0], 0), (907, rows[0][1], 0), (908, rows[0][1], 0)]
    usable = rows + odd[-2:]
    unit = np.array([v for _, v, _ in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([label for *_, label in usable])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    ids = np.array([i for i, *_ in usable])
    least = ids.copy()
    for _ in ids:
        least = np.minimum(least, np.where(near, least, 10**6).min(axis=1))
    expected = {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(axis=1), least)}
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = link_embeddings(table).collect()
    assert len(found) == len(rows) + len(odd)
    for row in found:
        assert (row.n_links, row.component_id) == expected.get(row.vec_id, (0, row.vec_id))
        assert row.kept == (row.vec_id == row.component_id)
    assert link_embeddings(table.limit(0)).count() == 0


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_new_shard_takes_rows_only_into_itself(spark, shards):
    keys = spark.range(4000).selectExpr("nullif(id, 0) as id").union(spark.range(5, 7))
    rows = assign_shards(keys, "id", shards).collect()
    assert len(rows) == 4002
    assert all(row.grown_shard in (row.shard, shards) for row in rows)
    for shard, count in Counter(row.shard for row in rows).items():
        assert 0.5 < count * shards / 4002 < 1.5
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(count))
    again = {row.id: row.shard for row in assign_shards(keys, "id", shards + 1).collect()}
    assert all(again[row.id] == row.grown_shard for row in rows)


def test_shards_keep_columns_of_any_name(spark):
    rows = spark.range(60).selectExpr("nullif(id % 3, 0) as id", "id as start", "id as position", "'x' as slot_group",
                                      "id as shard", "map('a', id) as key", "id as row")
    placed = assign_shards(rows, "id", 4)
    assert placed.columns == ["id", "start", "position", "slot_group", "key", "row", "shard", "slot", "grown_shard"]
    found = placed.collect()
    assert sorted(r.start for r in found) == list(range(60)) and all(r.key == {"a": r.start} for r in found)
    assert len({(r.id, r.shard) for r in found}) == 3
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(rows.limit(0), "id", 4).count() == 0


def test_url_rules_and_held_out_accuracy(spark):
    rng = random.Random(7)
    rules = (("ads.example", "/", "block"), ("news.example", "/", "allow"))

    def url(bad, host):
        path = "".join(rng.choice("0123456789") for _ in range(30)) if bad else "sport/today"
        return f"http://{host}/{path}" + ("?a=1&b=2&c=3" if bad else "")

    rows = [(url(i % 2, ("News.example", "x.ads.example")[i % 2]), i % 2) for i in range(400)]
    unseen = [(url(i % 2, "other.test"), i % 2) for i in range(100)]
    odd = [(None, None), ("", None), ("no scheme", None), ("http://ads.example", None), ("http://badads.example/", None)]
    table = spark.createDataFrame(rows + unseen + odd, "url string, verdict int")
    found = judge_urls(table, rules).collect()
    assert len(found) == 505
    held_out = [row for row in found if row.host == "other.test"]
    assert sum((row.verdict == "block") == row.row.verdict for row in held_out) >= 95
    by_url = {row.row.url: row for row in found}
    assert (by_url[None].host, by_url["no scheme"].path, by_url["http://ads.example"].rule) == ("", "", None)
    assert by_url["http://badads.example/"].rule is None
    assert all(row.rule for row in found if row.row.url in dict(rows))
    assert judge_urls(table.where(F.col("url") == "no scheme"), rules).first().verdict == "allow"


def test_every_record_belongs_to_one_range():
    noise = random.Random(8).randbytes(9000).replace(b"ab", b"\x1f\x8b\x08")
    data = b"".join(record_bytes(i, "http://x.test/", noise[:i * 150] + b"\x1f\x8b\x08", None) for i in range(60))
    for size in (1, 997, 20_000, len(data)) if len(data) < 4000 else (997, 20_000, len(data)):
        found = [r for at in range(0, len(data), size) for r in records_in_range(io.BytesIO(data), at, at + size)]
        assert len(found) == 60


def test_archives_hold_equal_payloads_once(spark):
    long = "é" * 600
    rows = [(1, "http://a.test/ x", long), (5, None, long), (3, "u", long), (4, "u", None), (6, "u", "short"),
            (7, "u", "short"), (8, "u", "")]
    archives = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {row.page: row for row in read_archives(archives, split_bytes=100).collect()}
    assert {page: row.refers_to for page, row in found.items()} == {1: 5, 3: 5, 5: None, 4: None, 6: None, 7: None, 8: None}
    assert bytes(found[5].payload).decode() == long and found[1].payload is None
    assert found[1].payload_bytes == 1200 and found[4].payload_bytes == 0
    empty = write_archives(spark.createDataFrame([], "page_id long, url string, html string"))
    assert read_archives(empty).count() == 0


def test_pages_without_a_key_are_archived(spark):
    long, key = "x" * 2000, 2**60 + 1
    rows = [(None, "u", long), (key, "u", long), (None, "u", "short"), (None, None, None), (None, "u", "y" * 2000),
            (None, "u", "y" * 2000)]
    archives = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = [(row.page, row.payload_bytes, row.refers_to) for row in read_archives(archives).collect()]
    assert sorted(found, key=str) == sorted([(None, 2000, key), (key, 2000, None), (None, 5, None), (None, 0, None),
                                             (None, 2000, None), (None, 2000, None)], key=str)
