import itertools
import random

import pytest

from tillwise.llm.components import connected_components
from tillwise.llm.near_duplicates import keep_one_per_group, near_duplicates, shingle_set
from tillwise.llm.repeated_lines import drop_repeated_lines


def brute_force(rows, words, percent):
    """The smallest doc_id of each row's group, by comparing all pairs."""
    sets = [set(shingle_set(text, words).tolist()) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        common = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            group = [group[a] if g == group[b] else g for g in group]
    smallest = {}
    for g, (doc_id, _) in zip(group, rows, strict=True):
        smallest[g] = min((x for x in (smallest.get(g), doc_id) if x is not None), default=None)
    return sorted((doc_id, smallest[g]) for g, (doc_id, _) in zip(group, rows, strict=True))


def test_groups_equal_brute_force(documents):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(60)]
    rows = []
    for base in range(6):
        text = rng.choices(vocabulary, k=rng.choice([4, 12, 60]))
        for _ in range(25):  # copies with ever more changed words, many close to the threshold
            copy = list(text)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000, "One"), (1001, "one"), (1002, "one two"), (1003, "ONE\ttwo "), (1004, "É x"), (1005, "é x")]
    found = near_duplicates(documents(rows), 2, 80).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == brute_force(rows, 2, 80)


def test_texts_without_words_and_repeated_rows(documents):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "same text here"), (4, "same text here"), (5, "same text here"), (6, "x " * 30_000)]
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(documents(rows), 2).collect()}
    assert found == {(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 2, 4), (5, 2, 4), (6, 1, 6)}
    kept = keep_one_per_group(documents(rows))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6]
    assert kept.columns == documents(rows).columns


def test_copies_are_still_found_after_repeated_lines_went(documents):
    def lines(name, count):
        return [" ".join(f"{name}{k}x{n}" for n in range(20)) for k in range(count)]

    article, passage = lines("article", 6), lines("passage", 1)
    near = [*article[:5], article[5].replace("article5x19", "changed")]
    rows = [
        (1, "\n".join(passage + lines("first", 3))),
        (2, "\n".join(article + passage)),
        (3, "\n".join(article + passage)),  # a copy, whose passage stands in the first document
        (3, "\n".join(article + passage)),
        (4, "\n".join(near)),
        (5, "\n".join(lines("own", 3) + passage + article[:1])),
    ]
    cleaned = drop_repeated_lines(documents(rows), min_docs=10, min_chars=20, keep_first=True, long_chars=60, copy_percent=80)
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts == {1: rows[0][1], 2: "\n".join(article), 3: "\n".join(article), 4: rows[4][1], 5: "\n".join(lines("own", 3))}
    assert sorted(r.doc_id for r in keep_one_per_group(cleaned).collect()) == [1, 2, 5]


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0
    assert keep_one_per_group(documents([])).count() == 0


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(5, 4), (3, 4), (3, 2), (9, 8), (8, 9), (None, 2)], [(k, k + 1) for k in range(40)]])
def test_connected_components(spark, edges):
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    expected = {n: n for e in edges if None not in e and e[0] != e[1] for n in e}
    for _ in edges:
        for a, b in edges:
            if a in expected and b in expected:
                expected[a] = expected[b] = min(expected[a], expected[b])
    assert found == expected
