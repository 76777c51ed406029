import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import hard_negatives, vector_search
from tillwise.llm.hard_negatives import mine_hard_negatives
from tillwise.llm.html_text import extract_main_text, main_text
from tillwise.llm.sharding import load_slot_map, place, plan_slots, shard_documents, slot_sizes, store_slot_map, with_slots
from tillwise.llm.url_trust import judge_urls, propagate
from tillwise.llm.vector_search import search_blocks, top_k, whole_components
from tillwise.session import scratch_path

PARAGRAPH = "This is a long paragraph of the article, with commas, and full stops. It goes on for a while, so that it looks like text."

# A made-up page with everything that may stand around an article.
PAGE = f"""<!DOCTYPE html><html><head><title>Page title</title><style>p{{margin:0}}</style></head><body class="has-sidebar">
<header><h2>Site name</h2></header><nav><ul><li><a href="/a">Home</a></li><li>News</ul></nav><div class="cookie-notice">We use cookies, really.</div>
<!-- a <p>comment</p> --><main><article><h1>A &amp; B</h1><p>{PARAGRAPH}<p>Caf&eacute; <b>bo</b>ld<br>new&nbsp;line
<ul><li>one<li>two</ul><aside>Aside text.</aside><form><p>Your name</p><input name=x></form><script>var t = "</p>";</script>
<p>{PARAGRAPH}</p><p>End.</p></article></main><section id="comments"><p>{PARAGRAPH} said a reader.</p></section>
<div class='sidebar'>{PARAGRAPH}</div><footer>&copy; 2024</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == f"A & B {PARAGRAPH} Café bold new line one two {PARAGRAPH} End."


def test_forms_and_widgets_around_the_article():
    around = '<nav>Home</nav><div class="share-buttons">Share this</div>'
    whole = f'<body><form id="aspnetForm" action="x">{around}<div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div><select><option>No</select></form></body>'
    assert main_text(whole) == f"{PARAGRAPH} {PARAGRAPH}"
    widget = f'<div class="elementor-widget elementor-widget-text-editor"><p>{PARAGRAPH}</p></div>'
    assert main_text(f"<body>{around}<main>{widget * 3}</main></body>") == " ".join([PARAGRAPH] * 3)
    small = f"<body><article>{f'<p>{PARAGRAPH}</p>' * 3}<div class='widget'><p>{PARAGRAPH}</p></div><form><p>Your name</p></form></article></body>"
    assert main_text(small) == " ".join([PARAGRAPH] * 3)


@pytest.mark.parametrize("page", [None, "", "   ", "<", "<p", "<!--", "<script>x", "<nav>menu</nav>", "<p></p></div></div>"])
def test_pages_without_text(page):
    assert main_text(page).strip("<p") == ""


def test_stray_quotes_and_labels_keep_the_article():
    assert main_text(f'<body><div class="a""><p>{PARAGRAPH}</p></div></body>') == PARAGRAPH
    assert main_text(f"<body><p title=don't>{PARAGRAPH}</p></body>") == PARAGRAPH
    assert main_text(f'<body><div class="sidebar-right"><p>{PARAGRAPH}</p></div><nav>Home</nav></body>') == PARAGRAPH
    assert main_text(f'<p>{PARAGRAPH} One <span class="search-highlight">word</span> more.</p>') == f"{PARAGRAPH} One word more."
    comments = f'<div class="comments">{f"<p>{PARAGRAPH}</p>" * 9}</div>'
    assert main_text(f"<body><p>{PARAGRAPH} Yes.</p>{comments}</body>") == f"{PARAGRAPH} Yes."


def test_plain_and_long_pages(spark):
    assert main_text("no markup at all, just words") == "no markup at all, just words"
    assert main_text("<div>" * 3000 + "<p>deep</p>") == "deep"
    pages = spark.createDataFrame([(1, "u", "<p>x</p>", "old"), (2, None, None, None)], "page_id long, url string, html string, text string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {1: "x", 2: ""}


def test_url_rules_and_trust(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")]
    # Made-up addresses.
    urls = [
        "https://A.example.NET/en/x?q=1", "http://b.example.net/fr/#/en/", "http://badexample.com/de/", "http://example.com/de/a", "http://c.net",
        "no address", None, "http://h.org/a?x=http://i.net/b", "http://links-to-spam.org/1",
    ]
    html = '<a class="x" href="https://b.example.net/fr/1">x</a><a href="/own">y</a>'
    pages = spark.createDataFrame([(k, u, html if k == 8 else None) for k, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[1] == ("b.example.net", "/fr/", "net/", "block")
    assert found[2][:3] == ("badexample.com", "/de/", None)
    assert found[3] == ("example.com", "/de/a", "example.com/de/", "block")
    assert found[4][:3] == ("c.net", "", None)
    assert found[5] == found[6] == ("", "", None, "allow")
    assert found[7][:2] == ("h.org", "/a")
    assert found[8] == ("links-to-spam.org", "/1", None, "block")
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_propagation_equals_power_iteration(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a")]
    links = spark.createDataFrame(edges, "source string, target string")
    found = {r.host: r for r in propagate(links, spark.createDataFrame([("a", 1.0, 0.0), ("c", 0.0, 1.0)], "host string, trust double, distrust double")).collect()}
    for name, pairs, seed in (("trust", edges, "a"), ("distrust", [(t, s) for s, t in edges], "c")):
        nodes, score = "abcd", dict.fromkeys("abcd", 0.0) | {seed: 0.15}
        for _ in range(24):
            score = {n: 0.15 * (n == seed) + 0.85 * sum(score[s] / sum(x == s for x, _ in pairs) for s, t in pairs if t == n) for n in nodes}
        for n in nodes:
            assert (found[n][name] if n in found else 0.0) == pytest.approx(score[n])


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 8)).round(1)
    vectors[100:160] = vectors[0]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [float("inf")] * 8)]
    table = whole_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = np.floor(64 * vectors.astype(np.float32).astype(float))
    expected = []
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = sorted((c for c in range(700) if c != q), key=lambda c: (-scores[c], c))[:20]
        expected += [(q, rank, c, int(scores[c])) for rank, c in enumerate(best, 1)]
    assert sorted(map(tuple, top_k(table, table.where("vec_id % 50 = 0")).collect())) == expected
    small = search_blocks(np.arange(0, 700, 50), whole[::50], np.arange(700), whole, 20, block=16)
    assert sorted(small) == sorted((q, c, s) for q, _, c, s in expected)
    assert top_k(table.limit(0), table.limit(0)).count() == 0
    assert top_k(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2


def test_top_k_with_repeated_rows_and_several_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "GROUP", 50)
    rows = [(k % 90, [k % 90 % 7, k % 5 - 2, 3]) for k in range(180)]
    table = spark.createDataFrame(rows, "vec_id long, parts array<long>")
    found = top_k(table, table.where("vec_id % 30 = 0"), k=8).collect()
    expected = []
    for q in (0, 30, 60):
        own = max(parts for i, parts in rows if i == q)
        best = sorted((-sum(a * b for a, b in zip(own, parts)), i) for i, parts in rows if i != q)[:8]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP", 100)
    rng = np.random.default_rng(2)
    parts = rng.integers(-9, 10, (400, 11)) + np.repeat(rng.integers(-9, 10, (8, 11)), 50, axis=0)
    parts[60:75], parts[120] = parts[50], 0  # ties, and a vector without direction
    labels = rng.integers(0, 3, 400).tolist()
    labels[20] = 9  # nothing else has this label
    rows = [(k, labels[k], parts[k].tolist()) for k in range(400)]
    odd = [(None, 1, [1] * 11), (900, None, [1] * 11), (901, 1, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, parts array<long>")
    expected = []
    for anchor in range(0, 400, 20):
        scores = parts @ parts[anchor]
        order = sorted((k for k in range(400) if k != anchor), key=lambda k: (-scores[k], k))
        for positive in [k for k in order if labels[k] == labels[anchor]][:5]:
            top = scores[positive]
            near = [k for k in order if labels[k] != labels[anchor] and 80 * top <= 100 * scores[k] <= 100 * top]
            expected += [(anchor, positive, rank, k, top, scores[k]) for rank, k in enumerate(near[:5], 1)]
    found = mine_hard_negatives(table, table.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    twice = mine_hard_negatives(table.union(table), table.where("vec_id = 40").union(table.where("vec_id = 40")))
    assert twice.groupBy("positive_id").count().where("count > 5").count() == 0
    assert mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_a_stored_slot_map_places_new_records(spark, documents):
    path = scratch_path(spark, "slots")
    old = {r.doc_id: r.shard for r in shard_documents(documents([(k, "x" * 50) for k in range(400)]), 5, path, slots=512).collect()}
    records = with_slots(documents([(k, "x" * 50) for k in range(200, 1200)]), 512).checkpoint()
    placed = place(records, load_slot_map(spark, path)).collect()
    assert sorted(r.doc_id for r in placed) == list(range(200, 1200))
    moved = [r for r in placed if r.doc_id < 400 and r.shard != old[r.doc_id]]
    assert len(moved) <= 20
    for shard in range(5):
        own = sorted(r.position for r in placed if r.shard == shard)
        assert own == list(range(len(own)))


def test_shards_are_balanced_and_gapless(spark, documents):
    rows = [(k, "x" * (k % 97 * 10)) for k in range(3000)] + [(7, "hot " * 20)] * 1500 + [(None, None)] * 20  # one key holds a third
    placed = shard_documents(documents(rows), 10, scratch_path(spark, "slots"), slots=512).cache()
    sizes = placed.groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.min("position").alias("low"), F.max("position").alias("high"),
                                        F.countDistinct("position").alias("places")).collect()
    assert placed.count() == len(rows) and len(sizes) == 10
    assert max(r.bytes for r in sizes) <= 1.02 * min(r.bytes for r in sizes)
    assert all((r.low, r.high, r.places) == (0, r.n - 1, r.n) for r in sizes)
    assert shard_documents(documents([]), 4, scratch_path(spark, "slots")).count() == 0


def test_a_new_shard_moves_few_slots(spark, documents):
    records = with_slots(documents([(k, "x" * 100) for k in range(4000)]), 512).checkpoint()
    path = scratch_path(spark, "slots")
    sizes = slot_sizes(records)
    store_slot_map(plan_slots(sizes, 8, slots=512), path)
    store_slot_map(plan_slots(sizes, 9, load_slot_map(spark, path), slots=512), path)
    before, after = (place(records, load_slot_map(spark, path, v)).select("doc_id", F.col("shard").alias(f"v{v}")) for v in (1, 2))
    moved = before.join(after, "doc_id").where("v1 != v2")
    assert 4000 / 9 * 0.9 <= moved.count() <= 4000 / 9 * 1.3
    assert moved.where("v2 != 8").count() <= 60
