import hashlib
import random
import re
import textwrap
from collections import Counter

import tiktoken
from pyspark.sql import functions as F

from corpus_pipeline import without_repeated_lines
from tillwise.llm.benchmark_leaks import benchmark_leaks, drop_leaking_documents
from tillwise.llm.byte_bpe import SPLIT, ByteBpe, encode_documents, vocabulary_path
from tillwise.llm.licenses import NOTICES, PHRASES, scan_licenses
from tillwise.llm.repeated_lines import drop_repeated_lines


def without_frequent_lines(rows, least, chars):
    key = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    lines = [(text or "").split("\n") for _, text in rows]
    counts = Counter(k for own in lines for k in {key(x) for x in own} if len(k) >= chars)
    kept = [[x for x in own if counts[key(x)] < least] for own in lines]
    return sorted((i, len(own), len(own) - len(rest), "\n".join(rest)) for (i, _), own, rest in zip(rows, lines, kept, strict=True))


def test_repeated_lines_equal_a_plain_count(documents):
    rng = random.Random(2)
    pool = ["Menu", " menu\t", "É", "é", "", " ", "Read more >", "x" * 5000, *(f"line {k}" for k in range(30))]
    rows = [(k, "\n".join(rng.choices(pool, k=rng.randint(1, 6)))) for k in range(80)] + [(90, None), (91, ""), (91, ""), (92, "\n\n")]
    for least, chars in ((10, 1), (3, 3)):
        for bits in (2**20, 2**9):  # a full filter changes nothing
            found = drop_repeated_lines(documents(rows), least, chars, filter_bits=bits).collect()
            assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in found) == without_frequent_lines(rows, least, chars)


def test_first_occurrence_stays(documents):
    rows = [(3, "shared\nc"), (1, "a\nShared\nshared"), (2, "shared")]
    found = drop_repeated_lines(documents(rows), 3, keep_first=True)
    assert {r.doc_id: r.text for r in found.collect()} == {1: "a\nShared", 2: "", 3: "c"}
    assert set(found.columns) == {*documents(rows).columns, "n_lines", "n_dropped"}
    assert drop_repeated_lines(documents([]), 2).count() == 0


def test_a_passage_that_two_documents_share_stays_in_the_first(spark, documents):
    passage, phrase = "A passage of many words, which nobody writes twice by chance, " * 5, "Thank you for reading this."
    rows = [(2, f"{passage}\n{phrase}\nown"), (1, f"before\n{passage}"), (3, f"{phrase}\n{passage.upper()}")]
    found = without_repeated_lines(spark, documents(rows), "")
    assert {r.doc_id: r.text for r in found.collect()} == {1: f"before\n{passage}", 2: f"{phrase}\nown", 3: phrase}
    assert found.columns == documents(rows).columns


def test_tokens_equal_a_common_encoder(documents):
    with open(vocabulary_path(), "rb") as file:
        own = ByteBpe(file.read())
    other = tiktoken.Encoding("other", pat_str=SPLIT, mergeable_ranks=own.ranks, special_tokens={})
    rng = random.Random(3)
    parts = ["the", "ing", "a", "É", "ß", "中文", "🙂", "́", " ", "  ", "\n", "\x1c", "\x85", "\xa0", "12", "'s", "--", "\x00", "qzx"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=300)) for _ in range(200)] + ["ab" * 20_000]
    for text in texts:
        assert own.encode(text).tolist() == other.encode_ordinary(text)
        assert own.decode(own.encode(text)) == text.encode()
    rows = {r.doc_id: r for r in encode_documents(documents([(1, "Hello world"), (2, None), (3, "")]), vocabulary_path()).collect()}
    assert rows[1].token_ids == other.encode_ordinary("Hello world") and rows[1].n_tokens == len(rows[1].token_ids)
    assert rows[1].decoded_sha256 == hashlib.sha256(b"Hello world").hexdigest()
    assert rows[2].n_tokens == rows[3].n_tokens == 0 and rows[2].ids_sha256 == hashlib.sha256(b"").hexdigest()


QUESTION = "Anna buys 12 apples and 30 pears for her sister, then Anna walks 5 km home with 12 apples in a blue paper bag."


def test_leaks_with_other_values(spark, documents):
    items = spark.createDataFrame([(1, QUESTION), (2, "too short"), (3, None)], "item_id long, text string")
    other = QUESTION.replace("12", "17").replace("30", "44").replace("5 km", "9 miles").replace("Anna", "Berta")
    mixed = QUESTION.replace("12", "17", 1).replace("Anna", "Carl", 1)
    rows = [(1, f"before it\n{QUESTION} after it"), (2, other), (3, "nothing of that kind stands in here at all"), (4, None), (5, ""), (1, QUESTION)]
    found = benchmark_leaks(documents(rows), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (1, 1), (2, 1)]
    assert next(r for r in found if r.doc_id == 2).consistency == 1.0
    assert [r.consistency < 1 for r in benchmark_leaks(documents([(9, mixed)]), items).collect()] in ([], [True])
    kept = drop_leaking_documents(documents(rows), items)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5] and kept.columns == documents(rows).columns
    assert benchmark_leaks(documents([]), items).count() == 0 and benchmark_leaks(documents(rows), items.limit(0)).count() == 0


# Made up for the test.
SALES = "Mirela sold 48 clips in April. Mirela then sold half as many clips in May. How many did Mirela sell altogether?"


def test_leaks_do_not_depend_on_where_names_stand(spark, documents):
    items = spark.createDataFrame([(1, SALES), (2, "What is the capital of France?")], "item_id long, text string")
    renamed = SALES.replace("Mirela", "Otto").replace("48", "62").replace("April", "June")
    rows = [
        (1, renamed), (2, f"and so {renamed}"), (3, SALES.lower()), (4, SALES.lower().replace("48", "62")), (5, SALES.upper()),
        (6, "he asked What is the capital of France?"), (7, "he asked: what is the capital of France?"), (8, "the capital of France is what he saw"),
    ]
    found = {(r.doc_id, r.item_id): r for r in benchmark_leaks(documents(rows), items).collect()}
    assert set(found) == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 2), (7, 2)}
    assert all(r.containment == 1 for r in found.values())
    assert found[3, 1].verbatim == found[5, 1].verbatim == found[7, 2].verbatim == 1


def test_a_sheet_of_variants_leaks_the_item(spark, documents):
    items = spark.createDataFrame([(1, SALES)], "item_id long, text string")
    people = [("Otto", "62", "June"), ("Ida", "17", "March"), ("Emil", "80", "July"), ("Ruth", "33", "August")]
    variants = [SALES.replace("Mirela", a).replace("48", b).replace("April", c) for a, b, c in people]
    longer = [v.replace("clips in", "red clips in", 1) for v in variants]
    mixed = SALES.replace("Mirela", "Otto", 1).replace("Mirela", "Ida", 1)
    found = {r.doc_id: r.consistency for r in benchmark_leaks(documents([(1, "\n".join(variants)), (2, " ".join(longer)), (3, mixed)]), items).collect()}
    assert found[1] == found[2] == 1 and found.get(3, 0) < 1


def test_license_phrases_equal_a_plain_scan(documents):
    rng = random.Random(4)
    parts = ["MIT", "License", "license", "Apache", "GNU general", "public", "cc", "BY", "by", "é", "the", "\n", "_", "4.0", "x" * 999]
    rows = [(k, rng.choice([" ", "-", ", "]).join(rng.choices(parts, k=rng.randint(1, 40)))) for k in range(150)] + [(200, None), (201, ""), (202, " .")]
    for row in scan_licenses(documents(rows)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), dict(rows)[row.doc_id] or ""))
        places = [(k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))


def test_license_notices(documents):
    rows = [
        (1, "intro\nRedistribution, and use in source or binary forms with modification are permitted provided the following conditions are met"),
        (2, "Released under the MIT License."),
        (3, "the use of forms is in the source"),
    ]
    found = {r.doc_id: (r.labels, r.base_labels) for r in scan_licenses(documents(rows)).collect()}
    assert found == {1: ("bsd", ""), 2: ("mit", "mit"), 3: ("", "")}
    assert scan_licenses(documents([]).where(F.lit(True))).count() == 0


def test_license_notices_run_across_lines(documents):
    mit, bsd = NOTICES["mit"][0], NOTICES["bsd"][0]
    wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(mit, 70))
    scattered = " ".join(f"{word} {'other words stand between these ' * 4}" for word in bsd.split())
    rows = [(1, f"/*\n{wrapped}\n */\ncode"), (2, "some text\n" * 50 + "\n".join(textwrap.wrap(bsd, 40))), (3, scattered)]
    found = {r.doc_id: (r.labels, r.score) for r in scan_licenses(documents(rows)).collect()}
    assert found == {1: ("mit", 1.0), 2: ("bsd", 1.0), 3: ("", 0.0)}
