"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
import re
from collections import Counter

from quotelake.llm import spelling_variants as sv


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def all_pairs(texts):
    runs = (r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), r) for r in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = []
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    return sorted(rows)


def test_words_one_edit_apart(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.choice([7, 8, 9]))): rng.choice([2, 3, 30, 400]) for _ in range(250)}
    long_word = "".join(rng.choices("abc", k=60))
    words |= {long_word: 40, long_word[:-1]: 3, long_word[1:]: 2, long_word[:30] + "z" + long_word[30:]: 2, "short": 9, "Straight": 50, "straigt": 4}
    for n in (sv.LONGEST_WALKED, 150):
        longer = "".join(rng.choices("abc", k=n))
        words |= {longer: 3, longer + "x": 30, longer[:9] + "x" + longer[9:]: 2, longer[:-9] + "x" + longer[-8:]: 2}
    texts = [None, "", "once only"] + [f"{w}, " * n for w, n in words.items()]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = sv.spelling_variants(sv.word_counts(docs)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == all_pairs(texts)
    assert sv.spelling_variants(sv.word_counts(docs.limit(0))).count() == 0
