"""The near-duplicate join against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from parcelwise.llm.jaccard_join import SizeClasses, keep_one_per_family, near_duplicate_components, part_keys


def shingles(text, size):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def families(texts, size, percent):
    """Smallest id reachable over links, by brute force."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in texts}


@pytest.fixture(scope="module")
def texts():
    # Made-up words; copies with a few words changed, chains of small edits, and many short texts with common parts.
    draw = random.Random(11)
    words = [f"w{n}" for n in range(400)]
    made = [None, "", " \n ", "One", "one", "two words", "TWO words", "a b c", "a b c d", "a b c d e f", "x " * 3000, "é Ö é", "É ö é"]
    for length in (7, 12, 40, 90, 300):
        for _ in range(6):
            text = [draw.choice(words) for _ in range(length)]
            for _ in range(7):
                made.append(" ".join(text))
                text = list(text)
                for _ in range(draw.choice([0, 1, 1, 2, length // 30 + 1])):
                    text[draw.randrange(length)] = draw.choice(words)
    passage = " ".join(draw.choice(words) for _ in range(60))
    made += [f"{passage} {' '.join(draw.choice(words) for _ in range(draw.randrange(2, 30)))}" for _ in range(40)]
    return dict(enumerate(made, 100))


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_families_match_brute_force(spark, texts, size, percent):
    docs = spark.createDataFrame([(t, i, "x") for i, t in texts.items()], "text string, doc_id long, tokens string")
    found = near_duplicate_components(docs, shingle=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == families(texts, size, percent)


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_the_keys_they_need(percent):
    draw = np.random.default_rng(5)
    for size in [*range(1, 60), *range(60, 900, 23)]:
        # As different as two similar sets can be: tokens replaced, and tokens only added.
        replaced = size * (100 - percent) // (100 + percent)
        added = size * (100 - percent) // percent
        tokens = draw.integers(0, 2**63, size + added, dtype=np.uint64)
        for a, b in [(tokens[:size], tokens[replaced : size + replaced]), (tokens[:size], tokens)]:
            text, sizes = np.repeat([0, 1], [len(a), len(b)]), np.array([len(a), len(b)])
            owner, keys, needed = part_keys(text, np.concatenate([np.sort(a), np.sort(b)]), sizes, SizeClasses(percent))
            assert len(set(keys[owner == 0]) & set(keys[owner == 1])) >= needed.max()


def test_odd_rows(spark):
    rows = [(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (3, "a b c d e"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicate_components(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (3, 3), (4, 4), (7, 3), (7, 3)]
    assert sorted(r.doc_id or -1 for r in keep_one_per_family(docs).collect()) == [-1, 3, 4]
    assert near_duplicate_components(docs.limit(0)).count() == 0
