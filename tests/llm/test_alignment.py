"""Token alignment against sets of bytes worked out token by token."""

import os
import tracemalloc
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from parcelwise.llm import alignment

# Made up for the test: odd characters, special tokens written as text, and text that a tokenizer changes.
TEXTS = [
    "The parcel on Oak Street was split, and the parcel on Elm Street was not.", "The parcel on Oak Street", None, "", " ",
    "  two  blanks\n\nand lines\t", "<|endoftext|> <s> </s> <unk> <0x41>", "a\x00b", "▁marked▁", "ﬁne ①", "Zoë 東京 🏠🏡 naïve",
    "x" * 300, "1234567890 " * 20, "The parcel on Oak Street",
    "end.\n New line \u00a0 \u00a0 wide\u2003 gap\u0085 next \x1c sep  ", "don't 's 've\n\n 're",
]


@pytest.fixture(scope="module")
def definitions():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.read_tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def spans(tokens):
    """``(id, first byte, end)`` of each token."""
    end, out = 0, []
    for number, value in tokens:
        out.append((number, end, end + len(value)))
        end += len(value)
    return out


def by_hand(definitions):
    a_of = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    b_of = sentencepiece.SentencePieceProcessor(model_proto=definitions.b)
    a_of.encode_special_tokens = True
    decoder = tokenizers.decoders.ByteLevel()
    out = []
    for text in TEXTS:
        a = b = []
        if text:
            encoded = a_of.encode(" " + text, add_special_tokens=False)
            shown = {c: i for i, c in enumerate(sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet()))}
            assert all(set(t) <= set(shown) for t in encoded.tokens)
            # A byte-level token has a character for each of its bytes.
            a = spans([(n, t) for n, t in zip(encoded.ids, encoded.tokens, strict=True)])
            pieces = [(n, b_of.id_to_piece(n)) for n in b_of.encode(text)]
            b = spans([(n, b"?" if b_of.is_byte(n) else p.replace("▁", " ").encode()) for n, p in pieces])
            joined = b"".join(bytes([int(p[3:5], 16)]) if b_of.is_byte(n) else p.replace("▁", " ").encode() for n, p in pieces)
            assert decoder.decode(encoded.tokens) == " " + text
            if joined != (" " + text).encode():
                a = b = []
        out.append((a, b))
    return out


def counted_links(aligned):
    counts = alignment.count_pairs(aligned)
    return alignment.with_rare_links(alignment.with_frequent_links(aligned, counts), counts)


def test_alignment_equals_that_of_single_tokens(spark, definitions):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id int, text string, n_a int")
    aligned = {r.doc_id: r for r in counted_links(alignment.align(docs, definitions)).collect()}
    expected = by_hand(definitions)
    assert not expected[8][0] and expected[6][0] and expected[7][0]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in expected]
    counts = Counter(pair for of_text in links for pair in of_text)
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    for i, (a, b) in enumerate(expected):
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [
            "|".join(",".join(str(n) for n, _, e in side if start < e <= end) for side in (a, b))
            for start, end in zip([0, *ends], ends, strict=False)
        ]
        row = aligned[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links[i]))
        assert row.groups == ";".join(groups)
        best = sum(counts[pair] == highest[pair[1]] for pair in links[i])
        assert (row.n_best, row.count_sum) == (best, sum(counts[pair] for pair in links[i]))


def test_rare_pairs_are_counted_like_frequent_ones(spark, definitions, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    aligned = alignment.align(docs, definitions)
    counts = alignment.count_pairs(aligned)
    usual = sorted(counted_links(aligned).collect())
    for most in (0, 30):
        monkeypatch.setattr(alignment, "FREQUENT_PAIRS", most)
        frequent = alignment.with_frequent_links(aligned, counts)
        assert frequent.filter("size(rare) > 0").count() > 5
        assert sorted(alignment.with_rare_links(frequent, counts).collect()) == usual


def test_links_are_looked_up_in_blocks(spark, definitions, monkeypatch):
    docs = spark.createDataFrame([(i, f"{'oak elm ' * (i % 7)}street") for i in range(200)], "doc_id int, text string").coalesce(1)
    aligned = alignment.align(docs, definitions)
    counts = {r.pair: (r.links, r.best) for r in alignment.count_pairs(aligned).collect()}
    expected = {r.doc_id: (sum(counts[p][1] for p in r.links), sum(counts[p][0] for p in r.links)) for r in aligned.collect()}
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 10)
    assert {r.doc_id: (r.n_best, r.count_sum) for r in counted_links(aligned).collect()} == expected


def test_remembered_tokens_take_little_room(definitions):
    reader = alignment.Reader(definitions)
    # Made up for the test: long numbers, each a part of many tokens.
    texts = [" ".join(str(7 ** (300 + i)) for i in range(500))]
    reader.read(["1"])
    tracemalloc.start()
    n_tokens = sum(len(ids) for ids in reader.read(texts).parts[:2])
    room = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert n_tokens > 100_000 and room < 12 * n_tokens


def test_pairs_that_share_a_group(spark, definitions):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    counted = {r.pair: r.links for r in alignment.count_pairs(alignment.align(docs, definitions, shared_groups=True)).collect()}
    expected = Counter()
    for row in alignment.align(docs, definitions).collect():
        for group in filter(None, row.groups.split(";")):
            a, b = (side.split(",") for side in group.split("|"))
            expected.update((int(j) << 32) + int(i) for i in a for j in b)
    assert counted == expected


def test_empty_table(spark, definitions):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align(docs, definitions)
    assert alignment.count_pairs(aligned).collect() == counted_links(aligned).collect() == []
