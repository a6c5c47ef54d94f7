"""Vector search, chat examples and page texts, on small rows built here."""

from __future__ import annotations

import random

import numpy as np

from sparkworks.llm import chat_format, html_text, vector_search


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = [rng.integers(-3, 4, 8).tolist() for _ in range(300)] + [[0] * 8, [1, 2]]
    rows = [(3 * n, [x / 4 for x in v]) for n, v in enumerate(vectors)]
    odd = [(1, None), (2, [None, 1.0]), (4, [float("nan")] * 8), (5, [float("inf")] * 8)]
    df = spark.createDataFrame(rows + odd, "id long, raw array<float>").select(
        "id", vector_search.integer_components("raw", 4).alias("vector"))
    got = vector_search.top_k_inner_product(df.where("id % 5 = 0"), df, 4, candidate_block=64, query_block=16).collect()
    whole = np.array([v + [0] * (8 - len(v)) for v in vectors])
    expected = []
    for n in range(0, len(vectors), 5):
        scores = whole @ whole[n]
        best = [k for k in np.lexsort((np.arange(len(vectors)), -scores)) if k != n][:4]
        expected += [(3 * n, rank + 1, 3 * int(k), int(scores[k])) for rank, k in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert vector_search.top_k_inner_product(df.limit(0), df, 4).count() == 0
    assert vector_search.top_k_inner_product(df, df.where("id = 0"), 4).where("query_id = 0").count() == 0


def test_chat_examples_hold_every_turn_and_train_on_replies(spark):
    # Made-up turns; some contain the marks of chat templates.
    marks = "</s>[INST] ok [/INST] <s>[user]\n\\ <\\s> a]\nb"
    turns = [(1, 0, "system", "rules"), (1, 1, "user", marks), (1, 2, "assistant", marks), (1, 3, "user", "more"),
             (1, 4, "assistant", "é😀"), (1, 5, "user", "bye"), (2, 0, "user", None), (3, 0, "assistant", ""), (4, None, None, "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_format.format_conversations(df)
    read = examples.select("conversation", "example", chat_format.trainable_text().alias("loss"),
                           chat_format.parse_turns().alias("turns")).orderBy("conversation", "example").collect()
    got = [(r["conversation"], r["loss"], [tuple(t) for t in r["turns"]]) for r in read]
    one = [(role, text) for conv, _, role, text in turns if conv == 1]
    assert got == [(1, marks, one[:3]), (1, "é😀", one[:5]), (1, "", one), (2, "", [("user", "")]),
                   (3, "", [("assistant", "")]), (4, "", [("", "x")])]
    digests = {r["conversation"]: r for r in chat_format.conversation_digests(examples).collect()}
    assert digests[1]["n_turns"] == 6 and digests[1]["loss_chars"] == len(marks) + 2
    assert chat_format.format_conversations(df.limit(0)).count() == 0


def test_marked_article_without_its_surroundings(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Menu</a></nav>"
            "<div class='ad'>Buy</div><article><h1>Head &amp; tail</h1><p>One<br>two <b>th</b>ree<p>Four&nbsp;five"
            "<script>var x='</p>';</script><aside>More</aside><form><p>Mail</p></form>"
            "<div class='comments'><article><p>Nice</p></article></div></article><footer>(c)</footer>")
    rows = [(1, "http://a.example/x", page), (2, None, None), (3, "http://a.example/y", ""), (3, "http://a.example/y", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r["page_id"], r["text"]) for r in html_text.main_text(df).collect())
    assert got == [(1, "Head & tail\n\nOne two three\n\nFour five"), (2, ""), (3, ""), (3, "")]
    assert html_text.main_text(df.limit(0)).count() == 0


def test_unmarked_pages_lose_the_lines_of_their_template(spark):
    page = lambda *lines: "".join(f"<div>{line}</div>" for line in ("Home", "News", *lines, "Imprint"))
    rows = [(n, f"https://b.example/{path}?q=1", page(*lines)) for n, (path, lines) in enumerate([
        ("a/1", ["Alpha", "Home"]), ("a/2", ["Beta"]), ("a/2b", ["Beta"]), ("z/1", ["Gamma"])])]
    rows.append((9, "https://alone.example/", page("Delta")))
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = {r["page_id"]: r["text"] for r in html_text.main_text(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == {0: "Alpha\n\nHome", 1: "Beta", 2: "Beta", 3: "Gamma", 9: "Home\n\nNews\n\nDelta\n\nImprint"}


def test_marked_pages_are_compared_too(spark):
    page = lambda advert, *articles: f"<div>Home</div><div>{advert}</div>" + "".join(
        f"<article>{''.join(f'<p>{line}' for line in lines)}</article>" for lines in articles)
    teaser = ["Read next", "A teaser"]
    rows = [(1, "http://c.example/1", page("Buy one", ["Alpha", "Same"], teaser)),
            (2, "http://c.example/2", page("Buy two", ["Beta", "Same"], teaser)),
            (3, "http://d.example/1", page("Buy one", ["Copied"])), (4, "http://d.example/2", page("Buy two", ["Copied"])),
            (5, "http://d.example/3", "<div>Home</div><div>Unmarked</div>"), (None, None, page("Buy", ["Alone"], teaser))]
    df = spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string")
    got = sorted(((r["page_id"] or 0, r["text"]) for r in html_text.main_text(df).collect()))
    assert got == [(0, "Alone\n\nRead next\n\nA teaser"), (1, "Alpha\n\nSame"), (1, "Alpha\n\nSame"), (2, "Beta\n\nSame"),
                   (3, "Copied"), (4, "Copied"), (5, "Unmarked")]


def test_pages_are_compared_across_tasks(spark):
    rng = random.Random(7)
    pages = []
    for k in range(60):
        own = pages[-1][2][1] if rng.random() < 0.4 and pages else f"text {k}"
        pages.append((f"h{k // 6}.example", f"h{k // 6}.example/{k:02d}", ["Menu", own, "Footer"], k))
    rows = [(k, f"https://{path}", "".join(f"<p>{line}</p>" for line in lines)) for _, path, lines, k in pages]
    pages.sort(key=lambda page: page[:2])
    expected = {k: "\n\n".join(lines) for k, lines in html_text.without_template(pages)}
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        df = spark.createDataFrame(rows, "page_id long, url string, html string")
        assert {r["page_id"]: r["text"] for r in html_text.main_text(df).collect()} == expected
    finally:
        spark.conf.set(setting, before)


def test_articles_in_elements_with_telling_names():
    share = "<p class='share'>Share<p>Body<ul><li class=share>Tweet<li>Item</ul><ol><li class='ad'>Buy</ol><p>End"
    pages = {"<article class='post category-social'><p>Body</article>": ["Body"],
             "<div class='content no-sidebar'><article>Body</article></div>": ["Body"],
             "<main class='has-sidebar'>Body</main>": ["Body"],
             "<div class='widget'><article>Body</article></div>": ["Body"],
             f"<article>{share}</article>": ["Body", "Item", "End"],
             "<article>Body<div class='site-footer'>Imprint<p>more</div><div id='related-posts'>Next</div></article>": ["Body"]}
    assert {html: html_text.page_blocks(html) for html in pages} == pages


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(8)
    for _ in range(300):
        a, b = (rng.choices("ABCX", k=rng.randrange(12)) for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        shared = html_text.shared_lines(a, b)
        rest = iter(b)
        assert len(shared) == longest[-1][-1] and all(a[k] in rest for k in sorted(shared))
