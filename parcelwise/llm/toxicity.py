"""Toxicity as matches of a weighted finite-state grammar over the clauses of a text.

Words are first mapped to symbols: insult, threat, target, negation, reported speech or other. Insults are word stems
learned from labelled texts, each with its own weight. Small transducers then read each clause's symbols: one finds an
insult or a threat and whether it has a target, one marks what a negation reaches, one what is reported from somebody
else. Their composition turns a clause into weights, and a text's matched clauses, not its single words, make its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = range(6)

LEXICON = {
    THREAT: "kill hurt destroy beat burn crush töten umbringen schlagen verletzen tuer frapper détruire matar golpear destruir",
    TARGET: "you your yourself u du dich dir euch te toi vous ton votre tú usted vosotros",
    NEGATION: "not no never nobody isn't aren't don't nicht kein keine nie pas jamais aucun nunca jamás",
    REPORT: "said says wrote claimed called quote quoted reported allegedly sagte schrieb behauptete dit écrit dijo escribió",
}
SYMBOLS = {word: symbol for symbol, words in LEXICON.items() for word in words.split()}

#: What a match weighs when a negation precedes it, when it is reported speech, and when it is aimed at somebody.
NEGATED, REPORTED, AIMED = 0.5, 0.5, 1.5
#: Words after which a negation no longer reaches.
NEGATION_REACH = 3
THREAT_WEIGHT = 3.0

#: Labelled texts used for learning, about; a hash of their ids chooses them. More would sharpen the weights little.
TRAINING_TEXTS = 10_000
STEM_LENGTHS = range(3, 10)
#: A stem is kept if so many toxic training texts have it and if it is so much more frequent in them (natural log).
MIN_STEM_TEXTS, MIN_STEM_WEIGHT = 5, 1.5
MAX_STEMS = 20_000

_CLAUSE_ENDS = re.compile(r"[.!?;:\n]+")
_WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass
class Grammar:
    """The learned part: insult stems with weights, and how a text's clause weights turn into a probability."""

    stems: dict[str, float]
    coefficients: tuple[float, ...] = (0.0, 0.0, 0.0)
    seen: dict[str, tuple[int, float]] = field(default_factory=dict)

    def symbol(self, word: str) -> tuple[int, float]:
        """The symbol and weight of a lower-case word; an insult weighs as its heaviest stem."""
        known = self.seen.get(word)
        if known is None:
            if len(self.seen) > 200_000:
                self.seen.clear()
            weight = max((self.stems.get(stem, 0.0) for stem in stems_of(word)), default=0.0)
            known = (INSULT, weight) if weight else (SYMBOLS.get(word, OTHER), THREAT_WEIGHT)
            self.seen[word] = known
        return known

    def clause(self, symbols: list[tuple[int, float]]) -> float:
        """The composed transducers' output for one clause."""
        total = 0.0
        reach, reported, aimed = 0, False, False
        open_threat = 0.0  # a threat is a match once its target is read, before or after it
        for symbol, weight in symbols:
            reach = max(0, reach - 1)
            if symbol == NEGATION:
                reach = NEGATION_REACH
            elif symbol == REPORT:
                reported = True
            elif symbol == TARGET:
                aimed = True
                total, open_threat = total + open_threat, 0.0
            elif symbol in (INSULT, THREAT):
                weight *= (NEGATED if reach else 1) * (REPORTED if reported else 1)
                if symbol == INSULT:
                    total += weight * (AIMED if aimed else 1)
                elif aimed:
                    total += weight
                else:
                    open_threat += weight
        return total

    def features(self, text: str | None) -> tuple[float, float]:
        """The weight of all matched clauses, damped, and the logarithm of the number of words."""
        total, n_words = 0.0, 0
        for part in _CLAUSE_ENDS.split((text or "").lower()):
            symbols = list(map(self.symbol, _WORDS.findall(part)))
            n_words += len(symbols)
            if any(s[0] < TARGET for s in symbols):
                total += self.clause(symbols)
        return math.log1p(total), math.log1p(n_words)

    def score(self, text: str | None) -> float:
        bias, by_weight, by_length = self.coefficients
        weight, length = self.features(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + by_weight * weight + by_length * length))))


def stems_of(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return [word + "$"] + [word[:n] for n in STEM_LENGTHS if n < len(word)]


def _fit(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small penalty."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return tuple(float(v) for v in w)


def learn_grammar(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> Grammar:
    """Learns stems and weights from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``, the latter 0 or 1.

    About ``training_texts`` labels are used. Rows without a text or label are left out. One half of the texts teaches
    the stems, the other half how clause weights turn into probabilities. Without texts of both kinds in both halves
    nothing is learned, and every score is 0.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    known = known.withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)))
    share = min(1.0, training_texts / max(1, known.count()))
    drawn = known.filter(F.col("draw") < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").dropna().join(drawn, "doc_id")

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = set(_WORDS.findall(text.as_py().lower()))
                counts[toxic > 0].update({"", *(stem for word in words for stem in stems_of(word))})
            stems = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems, pa.string()), *(pa.array([c[x] for x in stems], pa.int64()) for c in counts)],
                ["stem", "clean", "toxic"],
            )

    # The empty stem is in every text, so its counts are the numbers of texts.
    stems = (
        rows.filter("draw % 2 = 0").select("text", "toxic")
        .mapInArrow(count_stems, "stem string, clean long, toxic long")
        .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(F.col("toxic") >= MIN_STEM_TEXTS)
        .orderBy(F.expr("toxic / (clean + 1.0)").desc(), "stem")
    )
    found = {stem: (clean, toxic) for stem, clean, toxic in stems.limit(MAX_STEMS).collect()}
    n_clean, n_toxic = found.pop("", (0, 0))
    if not n_clean or not n_toxic:
        totals = stems.filter("stem = ''").first()
        n_clean, n_toxic = (totals.clean, totals.toxic) if totals else (0, 0)
    weights = {
        stem: math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))
        for stem, (clean, toxic) in found.items()
    }
    grammar = Grammar({stem: weight for stem, weight in weights.items() if weight >= MIN_STEM_WEIGHT})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [grammar.features(text.as_py()) for text in batch.column(0)]
            weight, length = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(weight, pa.float64()), pa.array(length, pa.float64()), batch.column(1)], ["weight", "length", "toxic"]
            )

    other = rows.filter("draw % 2 = 1").select("text", "toxic")
    sample = np.array(other.mapInArrow(measure, "weight double, length double, toxic int").collect(), float).reshape(-1, 3)
    if grammar.stems and len(set(sample[:, 2] > 0)) == 2:
        grammar.coefficients = _fit(sample[:, :2], sample[:, 2] > 0)
    else:
        grammar.coefficients = (-30.0, 0.0, 0.0)
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``(doc_id, score)`` for every row, from 0 to 1; whole texts are read, and null and empty texts have no match."""
    plain = Grammar(grammar.stems, grammar.coefficients)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [plain.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, score double")
