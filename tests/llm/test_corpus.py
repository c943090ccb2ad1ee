"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from quarry.llm import (decontamination, exact_dedup, language, near_dedup, packing, personal_data, quality_rules,
                        queries, sharding, token_counts, web_archive)

TEXTS = "doc_id long, text string, source string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: copies, null and empty texts, a repeated row, a null id, a long text."""
    long = " ".join(f"word{i % 997}" for i in range(30_000))
    rows = [(1, "a b  c", "x"), (2, "a b\tc", "x"), (3, None, "y"), (4, "", None), (5, "A b c", "y"), (5, "A b c", "y"),
            (None, "lost words here", "z"), (7, long, "z"), (8, long + " end", "z")]
    return spark.createDataFrame(rows, TEXTS)


def test_exact_copies(odd):
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_copies(odd).collect()}
    assert rows == {(1, 1, 2, True), (2, 1, 2, False), (3, 3, 2, True), (4, 3, 2, False), (5, 5, 2, True),
                    (None, None, 1, True), (7, 7, 1, True), (8, 8, 1, True)}
    kept = exact_dedup.drop_copies(odd)
    assert kept.columns == odd.columns
    assert sorted(kept.collect(), key=str) == sorted(odd.where("not doc_id <=> 2 and not doc_id <=> 4").distinct().collect(), key=str)
    assert exact_dedup.mark_copies(odd.limit(0)).count() == 0


def test_directory_splits_overfull_buckets():
    loads = {0: 5, 1: 5, 2: 1, 7: 100}
    buckets = exact_dedup.grow_directory(loads, depth=3, capacity=6)
    assert [first for _, first, _ in buckets] == [0, *(end for _, _, end in buckets[:-1])] and buckets[-1][2] == 8
    assert all(end - first == 1 or sum(loads.get(s, 0) for s in range(first, end)) <= 6 for _, first, end in buckets)


def brute_components(texts: dict[int, str | None], size: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        width = min(size, len(words))
        sets[i] = {tuple(words[j:j + width]) for j in range(len(words) - width + 1)} if words else set()
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_copies_match_brute_force(spark):
    base = [f"w{i * 7 % 101}" for i in range(80)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "one two", 3: "One  two"}
    for i in range(40):  # a chain of edits: neighbours are alike, the ends are not
        texts[10 + i] = " ".join(f"n{j}" if j < i else word for j, word in enumerate(base))
    found = near_dedup.group_near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), size=4)
    assert {r.doc_id: r.component_id for r in found.collect()} == brute_components(texts, 4)


def test_near_copies_of_odd_rows(odd):
    kept = near_dedup.drop_near_copies(odd)
    assert kept.columns == odd.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4, None, 7}
    assert near_dedup.group_near_copies(odd.limit(0)).count() == 0


def test_near_copies_of_a_text_without_id(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (4, text), (2, text + " end"), (9, "something else")], "doc_id long, text string")
    found = {(r.doc_id, r.component_id, r.keeper) for r in near_dedup.group_near_copies(docs).collect()}
    assert found == {(None, 2, False), (4, 2, False), (2, 2, True), (9, 9, True)}


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51)], "a long, b long")
    found = {r.node: r.component for r in near_dedup.components(edges).collect()}
    assert found == {**dict.fromkeys(range(31), 0), 50: 50, 51: 50}


def test_benchmark_passages(spark):
    item = "zero one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (4, "?!")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"Before, {item.upper()}! after"), (2, "a TINY, item"), (3, item[5:50]), (4, None), (5, "clean text"), (5, "clean text")],
        "doc_id long, text string")
    found = {(r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in decontamination.report(docs, benchmark).collect()}
    assert found == {(1, 14, 12, 1, True), (2, 3, 2, 1, True), (3, 9, 0, 0, False), (4, 0, 0, 0, False), (5, 2, 0, 0, False)}
    assert decontamination.report(docs, benchmark).count() == 6
    assert sorted(r.doc_id for r in decontamination.remove_documents(docs, benchmark).collect()) == [3, 4, 5, 5]
    cut = {r.doc_id: r.text for r in decontamination.remove_spans(docs, benchmark).collect()}
    assert cut[1] == "Before, after" and cut[2] == "a " and cut[5] == "clean text" and cut[4] is None
    assert decontamination.report(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_benchmark_passages_of_a_large_benchmark(spark, sf_dir, monkeypatch):
    docs, benchmark = (queries._table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    hit = benchmark.where("length(text) > 200").first().text
    long = spark.createDataFrame([(-1, " ".join(f"w{i % 1009}" for i in range(1_000_000)) + " " + hit)], "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(long)
    wanted = sorted(map(tuple, decontamination.report(docs, benchmark).collect()))
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    found = sorted(map(tuple, decontamination.report(docs, benchmark).collect()))
    assert found == wanted and found[0][0] == -1 and found[0][1] > 1_000_000 and found[0][5]


def test_personal_data_plain_and_disguised(spark):
    # Made-up identifiers.
    cases = {
        "mail jo@host.example.org or 10.0.0.256 and 10.0.0.25": ["jo@host.example.org", "10.0.0.25"],
        "card 4111 1111-1111 1111, no card 4111 1111 1111 1112": ["4111 1111-1111 1111"],
        "call +49 (30) 123-4567": ["+49 (30) 123-4567"],
        "write joe at mail dot example dot org now": ["joe at mail dot example dot org"],
        "jоe@exаmple.com": ["jоe@exаmple.com"],
        "plus four nine one seven one five five five one two": ["plus four nine one seven one five five five one two"],
        "we met at home, one of the two": [],
    }
    for text, expected in cases.items():
        _, found = personal_data.find_all(text)
        assert [text[a:b] for spans in found.values() for a, b in spans] == expected
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a@b.c")], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert rows[1].spans == "" and rows[1].base_sha256 == hashlib.sha256(b"").hexdigest() and rows[3].spans == "email:0:5"
    assert [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()] == [None, "", "[email]"]


def test_token_counts_splice_exactly(odd):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    for text in ["a" * 900, " " * 700 + "b" * 300, "ab  " * 300, "x y " * 400, "語 " * 500]:
        assert token_counts.count_long(processor, text, chunk=100, overlap=10) == len(processor.encode(text))
    got = {(r.doc_id, r.n_tokens) for r in token_counts.count_tokens(odd, tokenizer("piece_bpe_32k.model")).collect()}
    assert got == {(r.doc_id, len(processor.encode(r.text or ""))) for r in odd.collect()}


def test_letters_are_encoded_once_whatever_punctuation_follows(monkeypatch):
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    library, given = encoder._tokenizer, []

    class Listening:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder._tokenizer = Listening()
    list(encoder.encode(["harbour, harbour. harbour!? harbour"]))
    assert " ".join(given).count("harbour") == 1
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", 2_000)  # words are forgotten and taken over in between
    texts = ["harbour, harbour. harbour!? harbour",
             "(harbour) don't, we're. \u0130stanbul, e\u0301t\u00e9; \u00bb, 3rd. \u4e2d\u6587,", "", "\u03a3\u03a3, a<|endoftext|>."]
    for text in texts * 3:
        (ids,) = encoder.encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(odd):
    from tokenizers import Tokenizer

    words = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    packed = packing.pack_documents(odd, tokenizer("word_bpe_49k.json")).collect()
    total = sum(len(words.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in odd.collect())
    assert sum(r.length for r in packed) == total
    bins = defaultdict(list)
    for r in packed:
        bins[r.sequence_id].append((r.offset, r.length))
    for pieces in bins.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(bins) == -(-total // 4096)


def test_shards_are_even_and_keep_copies_together(odd, sf_dir, spark):
    assert sharding.minimax_cuts([4, 4, 4, 4], 2) == [2]
    assert sharding.minimax_cuts([9, 1, 1, 1], 2) == [1]
    for docs in (odd, queries._table(spark, sf_dir, "documents")):
        rows = sharding.assign_shards(docs, 16).collect()
        slots, shard_of = defaultdict(list), defaultdict(set)
        for r in rows:
            slots[r.shard].append(r.slot)
            shard_of[r.text_crc32].add(r.shard)
        assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(len(s) == 1 for s in shard_of.values())


def test_archives_round_trip(spark):
    # The second payload holds what separates records.
    page, tricky = "<p>" + "x" * 200, "a\r\n\r\nWARC/1.1\r\n\r\nb\r\n" + "y" * 100
    rows = [(3, "http://b.example/p", page), (1, "http://www.a.example/q#f", page), (2, None, tricky), (4, "u", None), (5, "u", "s"), (6, "u", "s")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "timestamp_seconds(page_id) captured_at")
    found = web_archive.archive_pages(pages).collect()
    assert [(r.url_key, r.page_id) for r in found] == sorted((r.url_key, r.page_id) for r in found)
    html = {i: (text or "").encode() for i, _, text in rows}
    assert {(r.page_id, r.payload_bytes, r.payload_digest) for r in found} == {
        (i, len(text), hashlib.sha256(text).hexdigest()) for i, text in html.items()}
    assert {r.page_id: r.refers_to for r in found if r.record_type == "revisit"} == {3: 1}


@pytest.mark.parametrize("ending", ["\r\n", "\r\n\r\n\r\n"])
def test_archives_of_pages_that_end_in_line_breaks(spark, ending):
    html = ["<p>one</p>" + ending, "<p>two</p>" + ending]
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", text) for i, text in enumerate(html)],
                                  "page_id long, url string, html string").selectExpr("*", "timestamp_seconds(page_id) captured_at")
    for files in (1, 2):
        found = web_archive.archive_pages(pages.repartition(files)).collect()
        assert [(r.page_id, r.payload_digest) for r in found] == [
            (i, hashlib.sha256(text.encode()).hexdigest()) for i, text in enumerate(html)]


def test_archives_of_pages_with_large_ids(spark, tmp_path):
    ids = [2**63 - 1, 10**13, 0, 2**62]
    pages = spark.createDataFrame([(i, "http://a.org/", f"page {i}") for i in ids], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert [r.page_id for r in queries.capture_histories(spark, str(tmp_path)).collect()] == sorted(ids)


def test_loser_tree_merges():
    runs = [[1, 4, 9], [], [2, 2, 8], [0], [3, 5, 6, 7]]
    assert list(web_archive.LoserTree(runs, lambda x: x)) == sorted(sum(runs, []))


def test_classifiers_on_held_out_documents(spark, sf_dir):
    docs = queries._table(spark, sf_dir, "documents")
    right = queries.languages(spark, sf_dir).where("held_out").join(docs, "doc_id").selectExpr("avg(int(lang_pred = lang))").first()[0]
    assert right >= 0.95
    labels = queries._table(spark, sf_dir, "labels")
    right = queries.quality_scores(spark, sf_dir).where("held_out").join(labels, "doc_id").selectExpr("avg(int(predicted = quality))").first()[0]
    assert right >= 0.9


def test_languages_are_learned_from_distinct_texts(spark, monkeypatch):
    # Made-up words: one German text has 5,000 copies, 40 others have none.
    rows = [("immer der gleiche satz", "de")] * 5_000 + [(f"wort{'x' * i} und haus", "de") for i in range(40)] + [
        (f"word{'x' * i} and house", "en") for i in range(40)]
    learned = []
    monkeypatch.setattr(language, "_fit", lambda samples, column, classes: learned.append(
        {r.lang: r["count"] for r in samples.groupBy("lang").count().collect()}))
    language.train(spark.createDataFrame(rows, "text string, lang string"), sample=50)
    assert learned[0] == {"de": 41, "en": 40}


def test_classifiers_with_nothing_to_learn(odd, spark):
    model = language.train(odd.selectExpr("text", "string(null) lang"))
    assert {r.lang_pred for r in language.identify(odd, model).collect()} == {"und"}
    assert language.drop_unknown(odd, model).count() == 7
    labels = spark.createDataFrame([], "doc_id long, quality int")
    from pyspark.sql import functions as F
    assert {r.score for r in quality_rules.score_quality(odd, labels, F.lit(True)).collect()} == {0.5}
