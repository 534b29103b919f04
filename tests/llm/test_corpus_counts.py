"""Token counts, filter interactions and spelling variants against plain versions, on small rows made up for these tests."""

import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from sentencepiece import SentencePieceProcessor

from adtrail.llm import filter_audit, spelling_variants, token_counts


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_token_counts_equal_the_public_encoder(spark, model):
    rng = random.Random(1)
    texts = [None, "", " ", "  \n", "\n", "a", " a  b ", "<s> </s> ▁x▁▁", "漢字かな" * 3000, "Zoë's\ttést\r\n 12345", "\x00\x01 ", "x" * 5000, "🙂 a🙂\n\n\nThe end"]
    texts += ["".join(rng.choices("ab T▁\n\t.1é漢", k=rng.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, text, "n") for i, text in enumerate(texts + texts)], "doc_id long, text string, parts string").repartition(3)
    plain = SentencePieceProcessor(model_proto=model)
    for most in (5, 30_000):
        count = token_counts.token_counter(docs, model, max_shared=most)
        for row in docs.select("text", count("text").alias("n")).collect():
            assert row.n == len(plain.encode(row.text or "")), row.text
    assert docs.where("doc_id < 0").select(token_counts.token_counter(docs.where("doc_id < 0"), model)("text")).count() == 0


def test_most_frequent_parts_of_all_texts(spark):
    docs = spark.createDataFrame([("the cat",), ("the dog",), (None,), ("a the the",)], "text string").repartition(4)
    assert token_counts.frequent_parts(docs, most=1) == [" the"]


def audit_rows() -> tuple[list, list]:
    words = [f"w{i}" for i in range(150)]
    texts = [None, "", " ".join(words), " ".join(words[:50]), " ".join(words[:50] * 3), "A" * 30 + " ".join(words), "AB " * 120, "$ " + " ".join(words), "x # y", "\t ".join(words) + "\r\n"]
    rng = random.Random(5)
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(300)] + [(7, texts[2], "en"), (7, texts[2], "en"), (None, texts[2], "en"), (None, "only here", "fr")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)] + [(4, 1, None), (999, 1, 1)]
    return docs, labels


def test_filter_interactions_equal_filters_applied_one_after_the_other(spark):
    docs, labels = audit_rows()
    good, toxic = {i for i, quality, _ in labels if quality == 1}, {i for i, _, bad in labels if bad == 1}
    last = float("inf")
    first: dict[str, float] = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", last), last if i is None else i)
    failing = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failing.append((lang or "", i, {name for name, fails in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search("[#$%&*|]", text), first[text] < (last if i is None else i))) if fails}))
    expected, removed_by = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {part for part, _, _ in failing}:
            rest = [row for row in failing if row[0] == part]
            for step, name in enumerate(order, 1):
                gone, rest = [r for r in rest if name in r[2]], [r for r in rest if name not in r[2]]
                removed_by[part, name] += len(gone)
                all_failing = [r for r in failing if r[0] == part and name in r[2]]
                expected[part, order, step] = (len(rest), len(gone), len(all_failing) - len(gone), sum(len(r[2]) == 1 for r in all_failing),
                                               sum(r[1] in good for r in gone), sum(r[1] in toxic for r in gone))
    found = filter_audit.filter_interactions(spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(3),
                                             spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == len(expected) == 4 * 120 * 5
    for r in found:
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == expected[r.part, r.filter_order, r.step]
        assert r.shapley == removed_by[r.part, r.filter_order[r.step - 1]]


def test_filter_interactions_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, cell int, digest string")
    assert filter_audit.filter_interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    return a != b and len(b) - len(a) <= 1 and any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))


def syllable_words(count: int) -> list[str]:
    """Made-up words that have many runs of letters in common, and some of their misspellings."""
    rng = random.Random(11)
    words = ["".join(rng.choices(["an", "er", "tio", "né", "s", "str"], k=rng.randint(2, 5))) for _ in range(count)]
    for word in list(words):
        at = rng.randrange(len(word))
        words.append(rng.choice([word[:at] + word[at + 1:], word[:at] + "e" + word[at:], word[:at] + "n" + word[at + 1:]]))
    return sorted({word for word in words if len(word) >= 5})


@pytest.mark.parametrize("least", [3, 30, 1000])
def test_near_words_share_an_index_key(least):
    words = syllable_words(400)
    runs = Counter(padded[at:at + size] for word in words for padded in [spelling_variants.START + word + spelling_variants.END]
                   for size in range(spelling_variants.SHORTEST, spelling_variants.LONGEST) for at in range(len(padded) - size + 1))
    common = {run: n for run, n in runs.items() if n > least}
    swallowed = common.keys() | {run[1:] for run in common if len(run) == spelling_variants.SHORTEST}
    keys = {word: set(spelling_variants.index_keys(word, common, swallowed)) for word in words}
    pairs = [(a, b) for a in words for b in words if len(a) <= len(b) and one_edit(a, b)]
    assert len(pairs) > 400
    for a, b in pairs:
        moved = {(gram, at + 1) for gram, at in keys[a]} if len(a) < len(b) else set()
        assert not keys[b].isdisjoint(keys[a] | moved), (a, b)


def test_spelling_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(12)
    counts = {word: rng.choice([1, 2, 3, 3, 4, 7, 9, 20, 50]) for word in syllable_words(150)}
    texts = [" ".join([word] * n) for word, n in counts.items()] + [None, "", "...", "Àbcde àbcde, ÀBCDE ÀBCDE; Àbcde"]
    counts |= {"Àbcde": 4}
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "word long, text string, n int").repartition(4)
    judged = {word: n for word, n in counts.items() if n >= 3}
    forms = {}
    for word, n in judged.items():
        near = sorted((-judged[other], other) for other in judged if one_edit(word, other))
        forms[word] = (len(near), near[0][1] if near and -near[0][0] >= 2 * n else None)
    rows = {r.word: r for r in spelling_variants.spelling_variants(docs).collect()}
    assert rows.keys() == judged.keys()
    for word, (n_near, form) in forms.items():
        root = word
        while forms[root][1]:
            root = forms[root][1]
        r = rows[word]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (judged[word], n_near, form, judged.get(form), root)
    assert sum(form is not None for _, form in forms.values()) > 30
    assert spelling_variants.spelling_variants(docs.where("word < 0")).count() == 0
