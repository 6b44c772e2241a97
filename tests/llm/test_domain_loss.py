"""The loss difference against bigram models counted in plain Python, on texts made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tillroll.llm import domain_loss
from tillroll.llm.domain_loss import BACKOFF, LEAST, ONCE_MORE


def _expected(docs, target):
    """Mean loss per word and side; what a document adds to the background itself is left out."""
    sides = [[t.lower().split() for t in texts] for texts in (target, docs)]
    single = [Counter(w for text in side for w in text) for side in sides]
    after = [Counter(w for text in side for w in text[:-1]) for side in sides]
    together = [Counter(pair for text in side for pair in zip([None, *text], text)) for side in sides]
    rare = {w for w in single[0] | single[1] if max(single[0][w], single[1][w]) < LEAST}
    size = len(single[0] | single[1]) - len(rare) + 1
    for counts in (*single, *after):
        unknown = sum(counts[w] for w in rare)
        counts.update({w: unknown - counts[w] for w in rare})
    total = [sum(len(text) for text in side) for side in sides]
    starts = [sum(bool(text) for text in side) for side in sides]
    for text in sides[1]:
        losses = [0.0, 0.0]
        for side, own in ((0, 0), (1, 1)):
            for before, word in zip([None, *text], text):
                seen = starts[side] if before is None else after[side][before]
                share = (max(single[side][word] - own, 0) + ONCE_MORE) / (max(total[side] - own, 0) + ONCE_MORE * size)
                losses[side] += math.log(max(seen - own, 0) + BACKOFF)
                losses[side] -= math.log(max(together[side][before, word] - own, 0) + BACKOFF * share)
        yield [x / len(text) for x in losses] if text else [None, None]


@pytest.mark.parametrize("share", [2e-5, 0.02, 2.0])
def test_losses_equal_plain_counts(spark, share):
    rng = random.Random(8)

    def texts(n, words):
        return [" ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(n)]

    common = ["the", "Of", "and", "to", *(f"w{i}" for i in range(60))]
    docs = [*texts(2_500, common), "once only", "the the the the", ""]
    target = [*texts(300, common[:20]), "rare once", ""]
    given = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(3).checkpoint()
    rows = domain_loss.cross_entropy_difference(
        given, spark.createDataFrame([(t,) for t in target], "text string"), word_share=share, pair_share=share
    ).collect()
    got = {r.doc_id: (r.target_loss, r.background_loss) for r in rows}
    assert len(rows) == len(docs)
    for i, losses in enumerate(_expected(docs, target)):
        assert got[i] == (pytest.approx(losses[0]), pytest.approx(losses[1])), docs[i]
