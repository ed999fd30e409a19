"""Periodic runs against a search over all periods."""

import random
import time

from parcelwise.llm import periodic


def all_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            length = i - start + q
            if length >= max(6, 4 * q):
                found.setdefault((start - q, length), q)
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def invented_texts(rng):
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(5)):
            part = [rng.choice("abcd"[: rng.choice([1, 2, 4])]) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 30]))]
            words += part * rng.choice([1, 1, 3, 4, 5, 9]) + part[: rng.randrange(len(part))]
        yield words


def test_runs_equal_those_of_a_full_search():
    texts = [[w.encode() for w in t] for t in invented_texts(random.Random(11))]
    assert sum(map(len, periodic.runs_of(texts))) > 200
    for words, runs in zip(texts, periodic.runs_of(texts), strict=True):
        assert runs == all_runs(words)


def test_collapsed_texts_and_odd_rows(spark):
    rows = [
        (1, "go on go on go\ngo on go on go on go on x", "extra"),
        (2, None, None),
        (3, "", None),
        (None, "a A a A a A", None),
        (3, "a a a a a a\x00", None),
        (4, "b b b b b b", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic.collapse_runs(docs.coalesce(1)).collect()]
    assert found == [
        (1, [(5, 8, 2)], "go on go on go go on x"),
        (2, [], ""),
        (3, [], ""),
        (None, [], "a A a A a A"),
        (3, [], "a a a a a a\x00"),
        (4, [(0, 6, 1)], "b"),
    ]
    assert periodic.collapse_runs(docs.limit(0)).collect() == []


def test_work_grows_with_the_length_of_a_text():
    rng = random.Random(2)
    for words in ([b"a"] * 400_000, [rng.choice([b"a", b"b"]) for _ in range(400_000)], [b"%d" % (i % 7919) for i in range(400_000)]):
        begun = time.process_time()
        periodic.runs_of([words])
        assert time.process_time() - begun < 15
