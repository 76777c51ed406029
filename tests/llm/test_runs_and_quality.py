import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillwise.llm.text_quality import judge_quality, measure_text
from tillwise.llm.word_runs import collapse_runs, find_runs


def runs_by_all_periods(words):
    """Every run of four periods and six words or more, by trying each period at each place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            smaller = any(all(words[k] == words[k - p] for k in range(start + p, end)) for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = random.Random(6)
    for _ in range(3000):
        texts = []
        for _ in range(rng.randint(0, 3)):
            text = [rng.randint(0, 4) for _ in range(rng.randint(0, 9))]
            for _ in range(rng.randint(0, 2)):
                part = [rng.randint(0, 2) for _ in range(rng.randint(1, 7))]
                text += (part * 6)[: rng.randint(0, 6 * len(part))] + [rng.randint(0, 2) for _ in range(rng.randint(0, 3))]
            texts.append(text)
        flat, owner = np.array(sum(texts, []), np.int64), np.repeat(np.arange(len(texts)), [len(t) for t in texts]).astype(int)
        expected, shift = [], 0
        for text in texts:
            expected += [(start + shift, length, period) for start, length, period in runs_by_all_periods(text)]
            shift += len(text)
        assert [tuple(run) for run in find_runs(flat, owner).tolist()] == expected


def test_repeats_are_cut_to_their_first_period(documents):
    rows = [(1, "so  a b A B a b\va b a b a b\nend"), (2, None), (3, " \t"), (4, "no no no no no"), (5, "é " * 7), (5, "é " * 7), (6, "la li " * 200_000)]
    table = documents(rows)
    found = {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.text) for r in collapse_runs(table).collect()}
    assert found == {
        1: (14, [(5, 8, 2)], "so a b A B a b end"),
        2: (0, [], ""),
        3: (0, [], ""),
        4: (5, [], "no no no no no"),
        5: (7, [(0, 7, 1)], "é"),
        6: (400_000, [(0, 400_000, 2)], "la li"),
    }
    assert set(collapse_runs(table).columns) == {*table.columns, "n_words", "runs"}
    assert collapse_runs(documents([])).count() == 0


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    counts = Counter(windows)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    covered = {k + d for k, window in enumerate(windows) if counts[window] > 1 for d in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_counts(documents):
    rng = random.Random(7)
    parts = ["a", "b", "é", "🙂", "c#", "<x>", "\n", "\n\n", " ", "\x85", "\xa0", "\v"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", "\n"]) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " ", "word " * 100_000]
    found = measure_text(documents(list(enumerate(texts)))).collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in sorted(found, key=lambda r: r.doc_id)] == list(map(measured, texts))


def test_rules_keep_prose_only(documents):
    rng = random.Random(8)
    prose = " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 9))) for _ in range(120)) + "."
    rows = [(1, prose), (1, prose), (2, prose.upper()), (3, prose.replace(" ", " $$ ")), (4, "short"), (5, None), (6, "same old words " * 50), (7, prose.replace(" ", "!! "))]
    found = judge_quality(documents(rows)).collect()
    assert sorted((r.doc_id, r.kept) for r in found) == [(1, True), (1, True), *((k, False) for k in range(2, 8))]
    assert judge_quality(documents([])).count() == 0
    assert judge_quality(documents(rows), {"never": F.col("n_words") < 0}).where("kept").count() == len(rows)
