"""Text operators against plain versions, on small rows made up for these tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from adtrail.llm import (byte_bpe, components, decontamination, language_id, line_dedup, order_minhash, partial_matching, repeated_passages,
                         revisits, simhash_dedup, text_scores, toxicity)

SCHEMA = "doc_id long, text string, score string, node string"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Odd texts: null, empty, short, repeated, long, without letters, and with wide characters."""
    long = prose(1, 900)
    return [None, "", "a", " \n\t ", "12 % 34", prose(2, 120), prose(2, 120), prose(3, 80) + prose(2, 100), long, long[:3000] + prose(4, 9), "x" * 1500,
            "漢字かな" * 150, "Zoë’s\x1c tést  it's  we'LL 123 " + prose(5, 6), prose(6, 40) + "\n" + prose(7, 30) + "\n" + prose(6, 40)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, text, "s", "n") for i, text in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_byte_bpe_equals_the_public_encoder_and_decodes(docs, texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+", mergeable_ranks=ranks, special_tokens={})
    encoded = docs.select("doc_id", byte_bpe.encoder(ranks)("text").alias("ids"))
    for row in encoded.select("*", byte_bpe.decoder(ranks)("ids").alias("back")).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_order_minhash_pairs_each_document_with_the_next(docs, texts, nothing):
    rows = {r.doc_id: r for r in order_minhash.compare_with_edited(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(text)
    assert rows[5].near_next == 1 and rows[5].fingerprint == rows[6].fingerprint
    assert 0.1 < rows[8].near_edited <= 1
    assert order_minhash.compare_with_edited(nothing).count() == 0


def test_order_minhash_notices_a_change_of_order():
    a, b = prose(10, 300), prose(11, 300)
    same = order_minhash.likeness(order_minhash.fingerprint(a + b), order_minhash.fingerprint(a + b[:-20]))
    turned = order_minhash.likeness(order_minhash.fingerprint(a + b), order_minhash.fingerprint(b + a))
    assert turned < same


def test_repeated_passages_equal_a_search_at_every_byte(docs, texts, nothing):
    data = [(text or "").encode() for text in texts]
    size = repeated_passages.LENGTH
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    rows = {r.doc_id: r for r in repeated_passages.without_repeated_passages(docs).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for at in range(len(d) - size + 1):
            if seen[d[at:at + size]] > 1:
                gone[at:at + size] = True
        runs = int((gone & ~np.concatenate(([False], gone[:-1]))[:len(gone)]).sum())
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (len(d), gone.sum(), runs)
        assert bytes(rows[i].kept) == bytes(np.frombuffer(d, np.uint8)[~gone])
    assert repeated_passages.without_repeated_passages(nothing).count() == 0


def test_simhash_groups_equal_a_comparison_of_all_pairs(spark, docs, texts, nothing):
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 62, 60)
    near = [int(p) ^ (1 << int(a)) ^ (1 << int(b)) for p in prints for a, b in rng.integers(0, 62, (4, 2))]
    values = sorted({*map(int, prints), *near})
    group = {v: v for v in values}
    for _ in values:
        merged = {v: min(group[w] for w in values if (v ^ w).bit_count() <= 3) for v in values}
        if merged == group:
            break
        group = merged
    links = simhash_dedup.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == group
    rows = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    assert rows[0].fingerprint == rows[1].fingerprint == rows[3].fingerprint == 0 and rows[3].component_id == 0
    assert rows[6].component_id == 5
    assert simhash_dedup.near_duplicates(nothing).count() == 0


def test_decontamination_equals_a_search_at_every_word(spark, docs, texts, nothing):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [("b", " ".join(prose(2, 120).split()[10:40])), ("a", "12. 34"), ("c", None), ("d", "..."), (None, prose(6, 12)), ("e", "no such words here"), ("b", "漢字")]
    hits = {r.doc_id: r for r in decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    windows = {}
    for item, text in items:
        found = words.findall((text or "").lower())
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[i:i + size]), set()).add(item)
    for i, text in enumerate(texts):
        found, hit, ids = words.findall((text or "").translate(str.maketrans(decontamination.UPPER, decontamination.LOWER))), set(), set()
        for window, owners in windows.items():
            for at in range(len(found) - len(window) + 1):
                if tuple(found[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    ids |= owners
        assert (hits[i].n_hit if i in hits else 0) == len(hit)
        if hit:
            assert hits[i].item_ids == sorted(ids - {None})
    assert decontamination.benchmark_hits(nothing, spark.createDataFrame(items, "item_id string, text string")).count() == 0


def test_line_dedup_keeps_one_line_of_each_component(spark, nothing):
    base = [prose(seed, 40) for seed in range(20, 24)]
    changed = [line.rsplit(" ", 1)[0] + " zzz" for line in base]
    rows = [(1, "\n".join([base[0], "", base[1], base[0]])), (2, "\n".join([changed[0], base[2], ""])), (3, changed[1]), (4, None), (5, ""), (None, base[3]), (6, changed[3]), (7, prose(99, 30))]
    docs = spark.createDataFrame([(i, text, "s", "n") for i, text in rows], SCHEMA)
    drop = {r.doc_id: r.lines for r in line_dedup.repeated_lines(docs).collect()}
    assert drop == {1: [3], 2: [0], 3: [0], None: [0]}
    left = line_dedup.without_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()}[1] == "\n".join([base[0], "", base[1]])
    assert line_dedup.repeated_lines(nothing).count() == 0


def test_line_dedup_equals_the_exact_similarity_of_all_lines(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text")
    rows = sorted((r.doc_id, at, line) for r in docs.collect() for at, line in enumerate((r.text or "").split("\n")) if line.strip(" "))
    sets = [frozenset(line[i:i + 5] for i in range(max(1, len(line) - 4))) for _, _, line in rows]
    group = list(range(len(rows)))

    def first(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if min(len(a), len(b)) * 5 >= max(len(a), len(b)) * 4 and first(i) != first(j):
                common = len(a & b)
                if common * 5 >= (len(a) + len(b) - common) * 4:
                    low, high = sorted((first(i), first(j)))
                    group[high] = low
    expected = {(doc, at) for i, (doc, at, _) in enumerate(rows) if first(i) != i}
    found = {(r.doc_id, at) for r in line_dedup.repeated_lines(docs).collect() for at in r.lines}
    assert len(expected) > 100 and found == expected


def test_line_dedup_finds_lines_with_one_character_changed(spark):
    # made-up lines, with and without spaces
    lines = [prose(seed, 40)[:60 + seed % 60] for seed in range(300, 340)] + [prose(seed, 40).replace(" ", "")[:60 + seed % 60] for seed in range(340, 380)]
    replaced = [line[:30] + "Z" + line[31:] for line in lines]
    inserted = [line[:9] + "Y" + line[9:] for line in lines]
    docs = spark.createDataFrame([(i, "\n".join(group)) for i, group in enumerate(zip(lines, replaced, inserted))], "doc_id long, text string")
    drop = {r.doc_id: r.lines for r in line_dedup.repeated_lines(docs).collect()}
    assert drop == {i: [1, 2] for i in range(len(lines))}


def test_line_dedup_compares_groups_too_large_for_one_pass(spark, monkeypatch):
    # made-up lines: copies of two bases, each with another character changed
    monkeypatch.setattr(line_dedup, "GROUP", 4)
    bases = [prose(seed, 40) for seed in (400, 401)]
    lines = [base[:at] + "Z" + base[at + 1:] for at in range(10, 70, 3) for base in bases]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id: r.lines for r in line_dedup.repeated_lines(docs).collect()} == {i: [0] for i in range(2, len(lines))}


def test_lines_are_cut_once_for_all_they_are_compared_with(monkeypatch):
    # made-up lines: variants of one base that are not alike, and a near copy of the first
    base = prose(402, 40)
    lines = [base[:at] + "".join(random.Random(at).choices("ABCDEFGH", k=30)) + base[at + 30:] for at in range(0, 120, 30)]
    lines.append(lines[0] + ".")
    rows = [(7, node, list(range(node)), line) for node, line in enumerate(lines)] + [(8, 0, [], lines[0]), (8, 1, [0], lines[1])]
    cut, shingles = [], line_dedup.shingles
    monkeypatch.setattr(line_dedup, "shingles", lambda line: cut.append(line) or shingles(line))
    batches = [pa.RecordBatch.from_pylist([dict(zip(("cell", "node", "hubs", "line"), row)) for row in part], pa.schema(
        [("cell", pa.int64()), ("node", pa.int64()), ("hubs", pa.list_(pa.int64())), ("line", pa.string())])) for part in (rows[:3], rows[3:])]
    assert [(r["a"], r["b"]) for batch in line_dedup.alike(iter(batches)) for r in batch.to_pylist()] == [(4, 0)]
    assert len(cut) == len(rows)


def test_lines_do_not_carry_the_text_of_their_document(spark):
    docs = spark.createDataFrame([(1, "a\nb")], "doc_id long, text string")
    plan = line_dedup.lines_of(docs, "doc_id", "text")._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64(text" in plan[plan.index("Generate"):] and "xxhash64(text" not in plan[:plan.index("Generate")]


def test_short_lines_of_least_similarity_share_a_band(spark):
    # 8 of 10 shingles are common
    lines = ["".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=14)) for seed in range(2000)]
    rows = [(2 * i + longer, line if longer else line[:12]) for i, line in enumerate(lines) for longer in (0, 1)]
    bands = {r.node: set(r.bands) for r in line_dedup.signatures(spark.createDataFrame(rows, "node long, line string")).collect()}
    assert np.mean([not bands[2 * i].isdisjoint(bands[2 * i + 1]) for i in range(len(lines))]) > 0.985


def test_unlike_lines_rarely_share_a_band(spark):
    # made-up lines of few different syllables, which have about one in ten shingles in common
    rng = random.Random(6)
    syllables = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2)) for _ in range(24)]
    rows = [(i, "".join(rng.choices(syllables, k=1500))) for i in range(600)]
    bands = Counter(band for r in line_dedup.signatures(spark.createDataFrame(rows, "node long, line string")).collect() for band in r.bands)
    assert sum(n * (n - 1) // 2 for n in bands.values()) < 600


def test_text_scores_equal_plain_counts_and_escapes(docs, texts, nothing):
    rows = {r.doc_id: r for r in text_scores.score_texts(docs, docs.where("doc_id > 4")).collect()}
    counts = Counter(w for text in texts[5:] for w in [*(text or "").encode().lower().split(), b""])
    total = sum(counts.values())
    for i, text in enumerate(texts):
        words = [*(text or "").encode().lower().split(), b""]
        expected = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert rows[i].base_score == pytest.approx(expected)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert rows[i].score < 0
    assert text_scores.score_texts(nothing, docs).count() == 0


def test_partial_matching_is_a_distribution():
    grams, counts = np.unique(partial_matching.packed(["abab abba", "baab"])[0], return_counts=True)
    levels = []
    for n in range(partial_matching.ORDER + 1, 0, -1):
        grams, counts = partial_matching.summed(grams & np.uint64((1 << 8 * n) - 1), counts)
        levels.insert(0, (grams, counts))
    trie = partial_matching.build_trie(levels)
    whole = partial_matching.log_probabilities(["ab"], trie)[0]
    shorter = partial_matching.log_probabilities([""], trie)[0]
    assert whole < 0 and shorter < 0
    # one byte and the end: all texts of one ASCII byte together are less likely than anything at all
    assert sum(10 ** partial_matching.log_probabilities([chr(i) for i in range(128)], trie)) < 1


@pytest.mark.parametrize("max_entries", [20, 1_200_000])
def test_text_scores_use_every_counted_run(docs, texts, max_entries):
    grams, counts = np.unique(partial_matching.packed([text or "" for text in texts[5:]])[0], return_counts=True)
    whole = partial_matching.build_trie(partial_matching.shorter_levels(grams, counts, partial_matching.ORDER + 1, 1))
    expected = partial_matching.log_probabilities([text or "" for text in texts], whole)
    rows = {r.doc_id: r.score for r in text_scores.score_texts(docs, docs.where("doc_id > 4"), max_entries=max_entries).collect()}
    assert [rows[i] for i in range(len(texts))] == pytest.approx(expected.tolist())


def test_languages_and_mixtures(spark, texts, docs):
    alphabets = {"one": "abcdefg", "two": "nopqrst", "three": "äöüßéèê"}
    rows = [(prose(seed, 60, letters), name) for name, letters in alphabets.items() for seed in range(30)] + [(None, "one"), ("abc", None)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ("one", "three", "two")
    asked = [prose(77, 50, "abcdefg"), prose(78, 50, "nopqrst"), prose(79, 90, "äöüßéèê") + prose(80, 30, "abcdefg"), None, "12 %"]
    found = spark.createDataFrame([(t,) for t in asked], "text string").coalesce(1).select(language_id.language_of(model)("text").alias("f")).select("f.*").collect()
    assert [r.lang_pred for r in found] == ["one", "two", "three", "und", "und"]
    assert found[0].score == 1 and 0.6 < found[2].score < 0.9


def labelled(spark, rows):
    """Documents and their labels, from pairs of both."""
    return (spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string"),
            spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(rows)], "doc_id long, toxic int"))


def test_toxicity_on_held_out_texts(spark):
    # the insult is a made-up word
    def text(seed, toxic):
        words = prose(seed, 80).split()
        return " ".join([*words[:40], "zorgwump", *words[40:]] if toxic else words)

    rows = [(text(seed, seed % 3 == 0), int(seed % 3 == 0)) for seed in range(300)] + [(None, 1), ("x", None)]
    model = toxicity.learn_toxicity(*labelled(spark, rows))
    asked = spark.createDataFrame([(text(seed, seed % 2 == 0), seed % 2 == 0) for seed in range(1000, 1060)] + [(None, False), ("", False)], "text string, toxic boolean")
    scored = asked.select("toxic", toxicity.toxicity_of(model)("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.3) == r.toxic for r in scored]) > 0.9
    assert all(0 <= r.score <= 1 for r in scored)


def test_toxicity_scores_keep_to_the_share_of_toxic_rows(spark):
    # made-up texts that tell nothing about their labels, of which one in ten is toxic
    rows = [(prose(seed, 30), int(seed % 10 == 0)) for seed in range(1000)]
    model = toxicity.learn_toxicity(*labelled(spark, rows), max_toxic=80, max_ordinary=80)
    toxic, ordinary = (np.mean(toxicity.score_texts([text for text, mark in rows if mark == label], toxicity.SavedBytes(model.toxic, model.ordinary), model)) for label in (1, 0))
    assert 0.1 * toxic + 0.9 * ordinary == pytest.approx(0.1, abs=0.03)


def test_toxicity_sample_has_different_texts(spark):
    docs, labels = labelled(spark, [(f"text {i}", i % 2) for i in range(40) for _ in range(9)])
    texts, counts = toxicity.sample_texts(docs.withColumnRenamed("doc_id", "id"), labels.withColumnRenamed("doc_id", "id"), {1: 15, 0: 100})
    assert (len(set(texts[1])), len(texts[1]), len(set(texts[0])), len(texts[0])) == (15, 15, 20, 20)
    assert counts == {0: 180, 1: 180}


def test_revisits_take_the_latest_earlier_response(spark):
    start = datetime(2024, 1, 1)
    url = "http://Site.example:80/a?y=2&x=1"
    rows = [("r1", url, 0, "response", 200, {"ETag": "1", "Date": "d1", "Content-Type": "t"}, "p1"), ("r2", url, 50, "response", 200, {"ETag": "2"}, "p2"),
            ("v1", "http://site.example/a?x=1&y=2#top", 49, "revisit", 304, {"etag": "1", "Date": "d2", "Content-Type": "other"}, None),
            ("v2", url, 50, "revisit", 304, {"ETag": "1"}, None), ("v3", url, 51, "revisit", 304, {"ETag": "1"}, None), ("v4", url, 2000, "revisit", 304, None, None),
            ("v5", "http://other.example", 3, "revisit", 304, {}, None), ("v6", None, 3, "revisit", 304, {}, None), ("v7", url, None, "revisit", 304, {}, None)]
    captures = spark.createDataFrame([(a, b, None if h is None else start + timedelta(hours=h), *rest) for a, b, h, *rest in rows],
                                     "record_id string, url string, captured_at timestamp, record_type string, status int, headers map<string,string>, payload_digest string")
    found = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {k: (r.outcome, r.response_id) for k, r in found.items()} == {
        "v1": ("resolved", "r1"), "v2": ("resolved", "r1"), "v3": ("changed", None), "v4": ("resolved", "r2"), "v5": ("no_response", None), "v6": ("no_response", None), "v7": ("no_response", None)}
    assert found["v1"].headers == {"etag": "1", "date": "d2", "content-type": "t"} and found["v1"].payload_digest == "p1"


def test_weak_and_strong_etags_of_revisits_are_equal(spark):
    url, start = "http://site.example/a", datetime(2024, 1, 1)
    tags = {"weak": 'W/"x"', "strong": '"x"', "other": 'W/"y"', "case": 'w/"x"'}
    rows = [("full", url, start, "response", 200, {"ETag": '"x"'}, "p")] + [
        (name, url, start + timedelta(hours=1), "revisit", 304, {"ETag": tag}, None) for name, tag in tags.items()]
    captures = spark.createDataFrame(
        rows, "record_id string, url string, captured_at timestamp, record_type string, status int, headers map<string,string>, payload_digest string")
    found = {r.record_id: r.outcome for r in revisits.resolve_revisits(captures).collect()}
    assert found == {"weak": "resolved", "strong": "resolved", "other": "changed", "case": "changed"}


def test_components_of_a_path_and_repeated_edges(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70), (None, 1)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}
