"""Toxic passages as maximum-scoring segments of token log-odds.

A word's score says how much likelier it is in a toxic document than in a clean
one, under a Dirichlet prior; a word that training has not seen takes the score
of its longest known beginning.  Other words cost a little.  One linear scan finds
every passage whose score can't be raised by extending or shortening it.

Extreme-value statistics turn a passage's score and the length of the text into the
chance that clean text reaches it.  The surprise of all passages adds up, and a
logistic curve fitted on the training rows maps the sum to a probability.

A word counts once per document, and near copies count once in training, so that
neither repetition looks like evidence.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import cut
from tillwise.llm.near_duplicates import shingle_set

#: Labelled rows that training reads at most, chosen by a hash of their doc_id.
TRAINING_ROWS = 20_000
#: Weight of the Dirichlet prior, in documents.
PRIOR = 4.0
#: A scored word or beginning occurs in so many toxic training rows at least.
LEAST_ROWS = 5
#: What a token costs, in nats, before its log-odds count.
COST = 1.0
#: Lengths of the word beginnings that are scored besides whole words.
BEGINNINGS = (7, 6, 5, 4)
EDGES = ".,;:!?\"'()[]{}<>*#%&$-_/\\|~`^+="


@dataclass
class ToxicityModel:
    """Log-odds of words (``word``) and beginnings (``begi*``), and the calibration."""

    log_odds: dict[str, float]
    rate: float = 1e-6
    slope: float = 1.0
    offset: float = -1.0

    def token_score(self, token: str) -> float:
        word = token.strip(EDGES).lower()
        for unit in _units(word):
            if unit in self.log_odds:
                return self.log_odds[unit] - COST
        return -COST

    def surprise(self, scores: list[float], tokens: int) -> float:
        """Minus the logarithm of the chance that clean text of this length has such passages."""
        expected = [self.rate * tokens * math.exp(-score) for score in scores]
        return sum(-math.log(max(-math.expm1(-e), 1e-300)) for e in expected)


def _units(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)] if word else []


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal-scoring segment as (start, end, score), in order, in linear time.

    Each one has a positive score, none can be extended or shortened to gain, and
    they don't overlap.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, total before, total after
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    for at in np.flatnonzero(scores > 0).tolist():
        start, before, after = at, float(totals[at]), float(totals[at + 1])
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower -= 1
            if lower < 0 or found[lower][3] >= after:
                found.append((start, at + 1, before, after))
                break
            start, _, before, _ = found[lower]
            del found[lower:]
            lower -= 1
    return [(start, end, after - before) for start, end, before, after in found]


def _with_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest and the largest shingle hash, of which near copies share at least one."""
    for batch in batches:
        sets = [shingle_set(text, 5).view(np.int64) for text in batch["text"].to_pylist()]
        ends = {name: pa.array([int(x[at]) if len(x) else 0 for x in sets], pa.int64()) for name, at in (("low", 0), ("high", -1))}
        yield pa.RecordBatch.from_pydict({"text": batch["text"], "toxic": batch["toxic"]} | ends)


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training rows per unit, by label; one row per unit and task."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            words = {token.strip(EDGES).lower() for token in (text or "").split()}
            counts[toxic].update({unit for word in words for unit in _units(word)})
    toxic = counts[1]
    yield pa.RecordBatch.from_pydict(
        {
            "unit": pa.array(list(toxic), pa.string()),
            "in_toxic": pa.array(list(toxic.values()), pa.int64()),
            "in_clean": pa.array([0] * len(toxic), pa.int64()),
        }
    )
    yield pa.RecordBatch.from_pydict(
        {
            "unit": pa.array(list(counts[0]), pa.string()),
            "in_toxic": pa.array([0] * len(counts[0]), pa.int64()),
            "in_clean": pa.array(list(counts[0].values()), pa.int64()),
        }
    )


def _passages(shared):
    """Token count and all passages of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value  # a worker keeps it between tasks, and the known tokens with it
        model, known = kept["model"], kept.setdefault("known", {})
        for batch in batches:
            sizes, passages = [], []
            for text in batch["__text"].to_pylist():
                tokens = (text or "").split()
                for token in {t for t in tokens if t not in known}:
                    known[token] = score_token(model, token)
                scores = np.fromiter(map(known.__getitem__, tokens), float, len(tokens))
                seen: set[str] = set()
                for at in np.flatnonzero(scores > 0).tolist():
                    word = tokens[at].strip(EDGES).lower()
                    if word in seen:
                        scores[at] = -COST
                    seen.add(word)
                if len(known) > 250_000:
                    known.clear()
                found = maximal_segments(scores)
                sizes.append(len(tokens))
                passages.append([{"start": a, "end": b, "score": s, "text": " ".join(tokens[a:b])} for a, b, s in found])
            rest = {c: batch[c] for c in batch.schema.names if c != "__text"}
            yield pa.RecordBatch.from_pydict(
                rest
                | {
                    "__tokens": pa.array(sizes, pa.int64()),
                    "__passages": pa.array(passages, _PASSAGES),
                }
            )

    return run


_PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("text", pa.string())]))
_PASSAGES_SQL = "array<struct<start: long, end: long, score: double, text: string>>"


def score_token(model: dict, token: str) -> float:
    return ToxicityModel(**model).token_score(token)


def _scan(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without ``text``, with its token count and passages."""
    shared = docs.sparkSession.sparkContext.broadcast({"model": vars(model)})
    rest = docs.drop("text")
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema]
    schema += ["__tokens long", f"__passages {_PASSAGES_SQL}"]
    return docs.select(*rest.columns, docs["text"].alias("__text")).mapInArrow(_passages(shared), ", ".join(schema))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1) and their texts.

    Rows with a null in either column are left out.  Without toxic or without clean
    rows, the model finds nothing toxic.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sample = cut(sample.mapInArrow(_with_ends, "text string, toxic int, low long, high long"))
    sample = cut(sample.dropDuplicates(["low"]).dropDuplicates(["high"]).select("text", "toxic"))
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({})
    share = sizes[1] / (sizes[0] + sizes[1])
    counts = sample.mapInArrow(_count_units, "unit string, in_toxic long, in_clean long")
    counts = counts.groupBy("unit").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
    odds = F.log((F.col("in_toxic") + PRIOR * share) / (F.col("in_clean") + PRIOR * (1 - share)) * ((1 - share) / share))
    strong = counts.where(F.col("in_toxic") >= LEAST_ROWS).select("unit", odds.alias("odds")).where(F.col("odds") > COST)
    model = ToxicityModel({r.unit: r.odds for r in strong.collect()})
    return _calibrated(model, _scan(sample, model))


def _calibrated(model: ToxicityModel, scanned: DataFrame) -> ToxicityModel:
    rows = scanned.select("toxic", "__tokens", F.col("__passages.score").alias("scores")).collect()
    clean = [r for r in rows if not r.toxic]
    model.rate = (sum(len(r.scores) for r in clean) + 0.5) / (sum(r["__tokens"] for r in clean) + 1)
    x = np.array([[model.surprise(r.scores, r["__tokens"]), 1.0] for r in rows])
    y = np.array([r.toxic for r in rows], float)
    weights = np.zeros(2)
    for _ in range(25):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
    model.slope, model.offset = max(0.0, float(weights[0])), float(weights[1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``passages`` to ``docs``, replacing columns of these names.

    ``passages`` lists every maximal segment with its first token, the token after
    its last, its score and its words.  ``text`` is left out.  A null or empty text
    has no passages and the lowest score.
    """
    scanned = _scan(docs.drop("toxicity", "passages"), model)
    chance = lambda p: -F.expm1(-F.lit(model.rate) * F.col("__tokens") * F.exp(-p["score"]))
    surprise = F.aggregate("__passages", F.lit(0.0), lambda total, p: total - F.log(F.greatest(chance(p), F.lit(1e-300))))
    score = 1 / (1 + F.exp(-(F.lit(model.slope) * surprise + F.lit(model.offset))))
    return scanned.select("*", score.alias("toxicity"), F.col("__passages").alias("passages")).drop("__tokens", "__passages")
