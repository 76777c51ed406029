import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from tillwise.llm import jobs
from tillwise.llm.toxicity import maximal_segments, score_toxicity, train


def test_segments_equal_brute_force():
    """The best segment, then the best ones on either side of it, and so on."""

    def split(scores, shift=0):
        spans = [(sum(scores[a:b]), -(b - a), a, b) for a, b in itertools.combinations(range(len(scores) + 1), 2)]
        best = max(spans, default=(0,))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return [*split(scores[:a], shift), (shift + a, shift + b, best[0]), *split(scores[b:], shift + b)]

    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.choice([-5, -3, -2, -1, 1, 2, 4]) + rng.random() / 64 for _ in range(rng.randint(0, 14))]
        found = maximal_segments(np.array(scores))
        assert [x[:2] for x in found] == [x[:2] for x in split(scores)]


def test_held_out_accuracy(spark, data_dir):
    """About a tenth of the toxic labels stand at texts without any toxic word; nothing can find those."""
    scored = jobs.toxicity_job(spark, f"{data_dir}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    counts = {(r.predicted, r.toxic): r["count"] for r in scored.join(labels, "doc_id").groupBy("predicted", "toxic").count().collect()}
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts.get((0, 1), 0))
    assert counts.get((1, 0), 0) <= 0.01 * counts[0, 0]


def test_odd_rows(spark, documents):
    texts = [(k, f"{k} and {k * k} {'you vile grub' if k % 3 == 0 else 'a green park'} {k + 7} or {k * 3}") for k in range(90)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(90)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = train(documents(texts), labels)
    rows = [(1, "such a vile, VILE grub!"), (2, None), (3, ""), (4, "green park " * 50_000), (5, "unknown words")]
    found = {r.doc_id: r for r in score_toxicity(documents(rows), model).collect()}
    assert found[1].toxicity > 0.7 > max(found[k].toxicity for k in (2, 3, 4, 5))
    assert [p.text for p in found[1].passages] == ["vile, VILE grub!"]
    assert score_toxicity(documents([]), train(documents([]), labels)).count() == 0
    assert score_toxicity(documents(rows), train(documents(texts), labels.where("toxic = 0"))).where(F.col("toxicity") > 0.7).count() == 0
