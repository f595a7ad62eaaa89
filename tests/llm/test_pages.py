"""Page operators on small made-up pages."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventfeatures.llm import page_text, url_filter, warc
from eventfeatures.llm.files import new_folder, stored

PAGE = ('<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li><a>Menu {0}</a></ul></nav>'
        '<div class="ad">Buy {0}</div><article><h1>Title {0}</h1><p><b>One &amp; two<br>three<p>Four\n  five {0}</p>'
        '<div class="comments"><p>First!</p></div></article><footer>&copy; {0}</footer>')


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i % 4)) for i in range(12)]
    rows += [(20, None, None), (21, "no scheme", ""), (22, "https://B.example?q", "plain <i>text"), (23, "x://c/\r\nd", "é" * 300_000)]
    return spark.createDataFrame([(*r, "y") for r in rows], "page_id long, url string, html string, host string").repartition(3)


def test_main_text_leaves_out_what_surrounds_it(pages):
    got = {r.page_id: r for r in page_text.extract(pages).collect()}
    assert len(got) == 16 and all(r.n_chars == len(r.text) for r in got.values())
    assert got[5].text == "Title 1\n\nOne & two three\n\nFour five 1"
    assert (got[20].text, got[21].text, got[22].text) == ("", "", "plain text")


def test_template_needs_equal_counts_and_one_order():
    a, b, c = ("x",), ("y",), ("z",)
    assert page_text.template([[a, b, c], [a, b]]) == {a, b, c}
    assert page_text.template([[a, b], [b, a]]) == set()


def test_one_page_in_another_order_leaves_the_template_valid():
    a, b = ("x",), ("y",)
    assert page_text.template([[a, b], [b, a], [a, b], [a, b]]) == {a, b}


def test_text_of_the_template_is_left_out_without_telling_names():
    rng = random.Random(2)
    own = [" ".join(rng.choices(["the", "sun", "of", "tree", "ran", "stone"], k=rng.randint(9, 40))) for _ in range(30)]
    box = '<div class="box1"><p>Call the office before the visit.</div>'
    pages = [f'<body>{box}<div id="post-{i}"><p>Written by author{i} today<p>{t}</div>' for i, t in enumerate(own)]
    for n in (3, 6, 30):
        assert page_text.main_texts(pages[:n]) == [f"Written by author{i} today\n\n{t}" for i, t in enumerate(own[:n])]
    odd = f'<body><div id="post-1"><p>Other text</div>{box}{box}'
    assert page_text.main_texts([*pages, odd])[:30] == page_text.main_texts(pages)
    assert page_text.main_texts([pages[0]] * 9)[0].startswith("Call the office")


def test_articles_are_returned_whole_whatever_the_host_repeats():
    recipe = ('<body><nav>Home</nav><div class="box1">All recipes</div><article><h1>Recipe for dish{0}</h1>'
              '<p>Take {0} eggs.</p><ul><li>Salt</li></ul><p>Serve warm.</p></article>')
    want = ["Recipe for dish{0}\n\nTake {0} eggs.\n\nSalt\n\nServe warm.".format(i) for i in range(60)]
    for n in (1, 2, 5, 30, 60):
        assert page_text.main_texts([recipe.format(i) for i in range(n)]) == want[:n]
    same = ['<body><div class="x">Visit {0}</div><article><p>One text that all pages of the host show.</p></article>'.format(i)
            for i in range(9)]
    assert set(page_text.main_texts(same)) == {"One text that all pages of the host show."}


def test_names_are_read_on_every_element():
    page = ('<article><h1 class="header">Title</h1><p class="advert">Buy<p>One <span class="share"><span>x</span>Share</span>'
            'two<blockquote class="comment"><p>First!</p></blockquote><p class="side-note">Three</p>'
            '<ul><li class="ad">Buy<li>Four</ul><img class="ad"><p id=promo>Buy</article><p>Below')
    assert page_text.main_texts([page]) == ["Title\n\nOne two\n\nThree\n\nFour"]


def test_queries_on_empty_pages(spark, pages):
    none = pages.limit(0)
    assert page_text.extract(none).count() == 0
    model = url_filter.train(url_filter.labelled_urls(spark))
    assert url_filter.judge(none, [("allow", "com/")], model).count() == 0
    folder = new_folder(spark, "test-empty")
    files = stored(warc.write_archives(none, f"{folder}/archives"), f"{folder}/list")
    assert warc.read_archives(files, f"{folder}/archives").count() == 0


@pytest.mark.parametrize("split_bytes,least", [(500, 0), (1 << 22, 100)])
def test_archives_return_every_page(spark, pages, split_bytes, least):
    folder = new_folder(spark, "test-warc")
    files = stored(warc.write_archives(pages, f"{folder}/archives", least), f"{folder}/list")
    got = {r.page_id: r for r in warc.read_archives(files, f"{folder}/archives", split_bytes).collect()}
    same = defaultdict(list)
    for r in pages.collect():
        same[(r.html or "").encode()].append(r)
    assert len(got) == 16
    for payload, rows in same.items():
        keep = max(r.page_id for r in rows) if len(payload) >= least else None
        for r in rows:
            g = got[r.page_id]
            revisit = keep not in (None, r.page_id)
            assert (g.record_type, g.refers_to) == (("revisit", keep) if revisit else ("response", None))
            assert g.payload_bytes == len(payload) and g.payload == (None if revisit else payload)
            assert g.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert g.url == (r.url and r.url.replace("\r\n", ""))


def test_longest_rule_decides_and_the_model_the_rest(spark):
    rules = [("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/")]
    urls = ["http://SHOP.com/en/1", "http://www.shop.com/en/?a", "http://my.shop.com/fr#x", "http://webshop.com/en/",
            "http://free-casino.example.org/win", "http://library.example.org/books", None, "shop.com/en/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    model = url_filter.train(url_filter.labelled_urls(spark))
    got = [tuple(r)[1:] for r in sorted(url_filter.judge(rows, rules, model).collect())]
    assert got[:6] == [("shop.com", "/en/1", "shop.com/en/", "block"), ("www.shop.com", "/en/", "www.shop.com/en/", "allow"),
                       ("my.shop.com", "/fr", "com/", "allow"), ("webshop.com", "/en/", "com/", "allow"),
                       ("free-casino.example.org", "/win", None, "block"), ("library.example.org", "/books", None, "allow")]
    assert [g[:3] for g in got[6:]] == [("", "", None)] * 2


def test_unwanted_hosts_are_told_by_names_not_learnt(spark):
    labelled = url_filter.with_parts(url_filter.labelled_urls(spark))
    labelled = labelled.withColumn("held", F.pmod(F.xxhash64(
        F.regexp_extract("host", r"^(?:www\.|m\.|blog\.)?([^.]+)", 1)), F.lit(4)) == 0)
    model = url_filter.train(labelled.where("not held").select("url", "label"))
    held = {r.url: r.label for r in labelled.where("held").collect()}
    rows = [(u, u) for u in [*held, "https://ads-track.example.org/en/584"]]
    got = {r.page_id: r.verdict == "block" for r in url_filter.judge(
        spark.createDataFrame(rows, "page_id string, url string"), [], model).collect()}
    assert got["https://ads-track.example.org/en/584"]
    shares = [sum(got[u] == label for u in held if held[u] == label) / list(held.values()).count(label) for label in (0, 1)]
    assert min(shares) > 0.65, shares
