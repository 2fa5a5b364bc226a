"""Title search against a plain version, and suggested titles against credits that were hidden."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from marquee.plans.title_search import title_search


def _plain_search(names, searches, k):
    names = {(t, n): set(n.lower().split()) for t, n in names}
    holding = Counter(word for words in names.values() for word in words)
    weight = {word: math.log(1 + len(names) / n) for word, n in holding.items()}

    def square(words):
        return sum(weight[w] ** 2 for w in words)

    result = []
    for search_id, text in searches:
        asked, scores = {w for w in text.lower().split() if w in weight}, defaultdict(float)
        for (title, _), words in names.items():
            if asked & words:
                near = square(asked & words) / math.sqrt(square(words) * square(asked))
                scores[title] = max(scores[title], near)
        best = sorted((-round(score, 6), title) for title, score in scores.items())[:k]
        result += [(search_id, rank, title, -score) for rank, (score, title) in enumerate(best, 1)]
    return sorted(result)


def test_title_search_matches_plain_version(spark):
    pick = random.Random(5)
    words = ["The", "the", "Night", "night", "of", "Ночь", "sea", "Sea", "x", "long", "II"]
    names = [(f"tt{pick.randrange(60):07d}", "  ".join(pick.choices(words, k=pick.randrange(6)))) for _ in range(300)]
    searches = [("a", "the night of nowhere"), ("b", "Nowhere"), ("c", ""), ("d", "SEA sea x"), ("e", "ночь")]
    found = title_search(
        spark.createDataFrame(names + names[:9], "titleId string, title string"),
        spark.createDataFrame(searches, "search_id string, text string"),
        7,
    )
    assert sorted(tuple(r) for r in found.collect()) == _plain_search(names, searches, 7)
