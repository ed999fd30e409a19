"""SimHash families against fingerprints and links worked out pair by pair."""

import random

import xxhash

from parcelwise.llm import simhash


def plain_fingerprint(text, size=4):
    words = (text or "").encode().translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))).split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def families(prints, most):
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= most:
                old, new = sorted((label[i], label[j]), reverse=True)
                label = [new if x == old else x for x in label]
    return label


def test_families_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeÉß", k=5)) for _ in range(300)]
    texts = [None, "", " \t\n", "One", "one", "one two THREE", "x\x00y a b c d"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 200, 2000]))
        for _ in range(8):
            texts.append(rng.choice([" ", "\n "]).join(words))
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, fingerprint string")
    rows = {r.doc_id: r for r in simhash.simhash_components(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == families(prints, 4)


def test_crowded_cells_are_split_without_losing_links(spark):
    rng = random.Random(5)
    prints = []
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(60):
            prints.append(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 6])))
    prints = list(dict.fromkeys(prints))
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    links = simhash.fingerprint_links(table, cell_variants=1 << 17, full_cell=1 << 13).collect()
    place = {p: i for i, p in enumerate(prints)}
    label = list(range(len(prints)))
    for link in links:
        a, b = place[link.fingerprint % 2**64], place[link.lead % 2**64]
        old, new = sorted((label[a], label[b]), reverse=True)
        label = [new if x == old else x for x in label]
    assert label == families(prints, 4)


def test_rows_without_an_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "e f g h")], "doc_id long, text string")
    rows = simhash.simhash_components(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert simhash.simhash_components(docs.limit(0)).collect() == []
