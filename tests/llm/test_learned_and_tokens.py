"""BPE against the reference tokenizer, and held-out accuracy of what is learned from labels."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from parcelwise.llm import byte_bpe, language, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tokens_match_and_decode(spark, ranks):
    draw = random.Random(4)
    parts = ["'", "'s", "'re", "x", "word", "é", "12", "½", " ", "  ", "\n", "\t", "　", "漢", "😀", "-", "_", "\x85", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(3000)] + [None, "", "ab" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    reference = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.with_decoded(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def folds(df):
    return df.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)


def test_language_of_held_out_texts(spark, sf001):
    docs = folds(spark.read.parquet(f"{sf001}/documents.parquet"))
    learned = language.learn_languages(docs.filter("not held_out"))
    found = language.identify(docs.filter("held_out"), learned).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "é"), (5, "the\0end\0"), (6, "\0")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.identify(odd, learned).orderBy("doc_id").collect()] == [True, True, True, False, False, True]
    assert {r.lang_pred for r in language.identify(odd, {}).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = folds(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"))
    grammar = toxicity.learn_grammar(docs, labels.filter("not held_out"))
    found = toxicity.score_toxicity(docs, grammar).join(labels.filter("held_out"), "doc_id").select("score", "toxic").collect()
    caught = sum(r.toxic for r in found if r.score >= 0.3)
    assert caught / sum(r.toxic for r in found) > 0.85
    assert caught / sum(r.score >= 0.3 for r in found) > 0.85


def test_clauses_weigh_by_context():
    grammar = toxicity.Grammar({"idiot$": 2.0})

    def weight(text):
        return grammar.clause([grammar.symbol(w) for w in text.split()])

    assert weight("you are an idiot") > weight("an idiot") > weight("not an idiot") > weight("he said not an idiot") > 0
    assert weight("they will hurt you") > 0 == weight("it can hurt")
    # Made-up threats whose target comes first, one per language.
    for threat in ("you they will hurt", "ich werde dich töten", "je vais vous frapper", "te voy a matar"):
        assert weight(threat) == weight("they will hurt you")


def test_nothing_learned_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    grammar = toxicity.learn_grammar(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.01 for r in toxicity.score_toxicity(docs, grammar).collect())
