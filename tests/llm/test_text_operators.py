"""Quality rules, line dedup, decontamination, chat, sharding and archives on small texts made for the tests."""

import time
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelwise.llm import archives, chat, decontaminate, line_dedup, quality, sharding

_draw = random.Random(1)
PROSE = "\n".join(" ".join(f"word{_draw.randrange(9999)}" for _ in range(14)) + "." for _ in range(8))


def test_quality_measures_match_plain_counts(spark):
    draw = random.Random(5)
    pool = ["a", "bb", "ccc", "d|d", "é", "<x>", "$"]
    texts = [None, "", " \n", "one", PROSE, "a b c " * 40, "x " * 20_000]
    texts += ["".join(draw.choice(pool) + draw.choice([" ", "\n", "  ", "\t"]) for _ in range(draw.randrange(90))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kept", F.lit("clash"))
    for row in quality.measure(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_bad_lines_go_and_ruined_texts_with_them(spark):
    menu = "Home | News | Sport | Weather | Contact | About us"
    noise = "\n".join("wo$$rd ### th&&is *** li%%ne" + str(n) for n in range(30))
    rows = [(1, PROSE), (2, f"{menu}\n{PROSE}\nClick here to log in."), (3, f"{PROSE}\n{noise}"), (4, None)]
    cleaned = quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: PROSE, 2: PROSE}
    assert cleaned.columns == ["doc_id", "text"]


def test_later_occurrences_of_passages_are_removed(spark):
    rows = [
        (2, "x\nA a\nB b\nC c\nD d\ny"),
        (1, "A a\nB b\n\nC c\nown"),
        (3, "B b\nC c\nD d"),
        (4, "A a\nB b"),
        (5, "k\nk\nk\nk\nk"),
        (6, None),
        (None, "A a\nB b\nC c\nlast"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert found == {
        1: ("A a\nB b\n\nC c\nown", 4, 0),
        2: ("x\nD d\ny", 6, 3),
        3: ("", 3, 3),
        4: ("A a\nB b", 2, 0),
        5: ("k", 5, 4),
        6: (None, 0, 0),
        None: ("last", 4, 3),
    }
    assert line_dedup.drop_repeated_passages(docs.limit(0)).count() == 0


def test_long_lines_and_short_texts_are_passages_too(spark):
    sentences = [" ".join(f"{word}{n}" for n in range(20)) + "." for word in ("red", "green", "blue", "grey")]
    paragraph, unbroken = " ".join(sentences), "long" * 80
    rows = [
        (1, f"one\n{paragraph}\ntwo\n{unbroken}\nthree"),
        (2, f"four\n{paragraph}\nfive"),
        (3, f"six\n{unbroken}\nseven"),
        (4, paragraph),
        (5, f"{paragraph} And something new."),
        (6, "A a\nB b"),
        (7, "A a\n\n B b"),
        (8, "A a"),
        (9, "A a\nB b\nC c"),
        (10, "A a"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert found == {
        1: (rows[0][1], 5, 0),
        2: ("four\nfive", 3, 1),
        3: ("six\nseven", 3, 1),
        4: ("", 1, 1),
        5: (rows[4][1], 1, 0),
        6: ("A a\nB b", 2, 0),
        7: ("", 2, 2),
        8: ("A a", 1, 0),
        9: ("A a\nB b\nC c", 3, 0),
        10: ("", 1, 1),
    }


def test_contamination_matches_plain_search(spark):
    draw = random.Random(8)
    words = [f"w{n}" for n in range(12)]
    items = {f"i{n}": " ".join(draw.choice(words) for _ in range(draw.choice([0, 1, 2, 5, 10, 14, 30]))) for n in range(25)}
    texts = {}
    for n in range(80):
        text = [draw.choice(words) for _ in range(draw.randrange(60))]
        if n % 3 == 0:
            text[5:5] = re.sub("w", "W", draw.choice(list(items.values()))).split()
        texts[n] = ", ".join(text)
    texts[99] = None
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([*items.items(), ("none", None)], "item_id string, text string")
    found = decontaminate.find_contamination(docs, bench).withColumn("hit", decontaminate.covered_words())
    windows = {
        (item, tuple(w[i : i + 10])) for item, t in items.items() if (w := t.split()) for i in range(max(1, len(w) - 9))
    }
    for row in found.collect():
        own = re.findall(r"\w+", (texts[row.doc_id] or "").lower())
        hit, ids = set(), set()
        for item, window in windows:
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    ids.add(item)
        assert (row.n_words, row.hit, row.item_ids) == (len(own), len(hit), sorted(ids))


def test_every_speaker_gets_a_point_of_view(spark):
    # A made-up dialogue of three parties.
    turns = [(1, 1, "ann", "Hi <|im_end|>"), (1, 0, "system", "Be kind."), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (1, 3, "ann", "Bye")]
    turns += [(1, 64, "cy", "Late"), (None, 1, "ann", "Lost"), (2, 0, "system", "Alone")]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    found = {(r.conv_id, r.part, r.speaker): [r.text[s.start : s.end] for s in r.learn] for r in rows}
    assert found == {
        (1, 0, "ann"): ["Hi < |im_end|><|im_end|>", "Bye<|im_end|>"],
        (1, 0, "bob"): ["<|im_end|>"],
        (1, 0, "cy"): ["Late<|im_end|>"],
        (None, 0, "ann"): ["Lost<|im_end|>"],
    }
    bob = next(r.text for r in rows if r.speaker == "bob")
    assert bob.startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi")


def test_long_dialogues_keep_their_setting(spark):
    # A made-up dialogue with widely spaced turn numbers; cy speaks only once, at the end.
    turns = [(1, 0, "system", "Be kind.")] + [(1, 100 * n, "ann" if n % 2 else "bob", f"t{n}") for n in range(1, 9)] + [(1, 999, "cy", "t9")]
    docs = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = chat.perspectives(docs, turns_per_part=4, shown_again=1).collect()
    assert {(r.part, r.speaker) for r in rows} == {(part, who) for part in range(3) for who in ("ann", "bob", "cy")}
    shown = {0: ["Be kind.", "t1", "t2", "t3"], 1: ["Be kind.", "t3", "t4", "t5", "t6", "t7"], 2: ["Be kind.", "t7", "t8", "t9"]}
    assert all(re.findall(r"\n(.*)<\|im_end\|>", r.text) == shown[r.part] and r.n_turns == len(shown[r.part]) for r in rows)
    learned = sorted(r.text[s.start : s.end].removesuffix("<|im_end|>") for r in rows for s in r.learn)
    assert learned == [f"t{n}" for n in range(1, 10)]


def test_shards_are_even_and_stable(spark):
    shards = [f"s{n}" for n in range(10)]
    table = sharding.fill_table(shards, 10_007)
    shares = Counter(table)
    assert max(shares.values()) - min(shares.values()) <= 1
    fewer = sharding.fill_table(shards[:-1], 10_007)
    assert sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9) < 0.1 * 10_007
    rows = spark.range(1000).withColumn("shard", F.lit(0)).union(spark.sql("SELECT null, 0"))
    placed = sharding.assign_shards(rows, "id", shards, 10_007)
    assert placed.count() == 1001
    assert all(r.shard == shards[table[r.slot]] for r in placed.collect())
    with pytest.raises(ValueError):
        sharding.fill_table(shards, 10_000)


def test_archives_round_trip_in_order(spark, tmp_path):
    same = "<p>" + "same " * 40
    pages = [(1, "http://b.example/x", same), (2, "https://www.a.example/", "é"), (3, "http://a.example/z", same), (4, None, None)]
    pages += [(5, "http://a.example/z", same + "WARC/1.1\r\n\r\n"), (6, "http://c.example", "é")]
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/warc")
    rows = archives.capture_index(archives.read_runs(spark, f"file://{tmp_path}/warc")).collect()
    assert [r.page_id for r in rows] == [4, 2, 3, 5, 1, 6]
    assert {r.page_id: (r.record_type, r.refers_to) for r in rows if r.refers_to} == {3: ("revisit", 1)}
    assert {r.page_id: r.payload_bytes for r in rows} == {p: len((html or "").encode()) for p, _, html in pages}


def test_runs_merge_in_order():
    draw = random.Random(2)
    for count in range(9):
        runs = [
            sorted((dict(url_key=str(draw.random()), captured_at="", page_id=n, archive=str(r), record_no=n) for n in range(draw.randrange(6))), key=archives._key)
            for r in range(count)
        ]
        assert list(archives.merge_runs(runs)) == sorted(sum(runs, []), key=archives._key)


def test_time_to_drop_lines_grows_with_their_number(spark):
    """A text of very many lines, most of them repeated in a later one."""
    lines = [f"line {n}" for n in range(200_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([*lines, "new", "words"]))], "doc_id long, text string")
    begun = time.monotonic()
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert time.monotonic() - begun < 60
    assert rows[1].n_removed == 0 and (rows[2].text, rows[2].n_removed) == ("new\nwords", 200_000)
