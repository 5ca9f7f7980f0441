"""Main text of made-up pages."""

import random

from cloudtrace.llm.pages import blocks_of, main_text, page_texts, shared_lines

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/x">Menu</a></ul></nav><!-- ad --><div class="ad">Buy <div>now</div></div>
<article><h1>A &amp; B</h1><p><b>First&nbsp; one.<br><p>Second
 <i>line</i> here &#233;.</p><p class="notice">Cookies<p>Third &lt;p&gt;</p><aside>See also</aside><form>Mail</form>
<div class='comments'><p>Nice post</p></div></article><footer>&copy; Site</footer>"""


def texts(spark, rows):
    pages = spark.createDataFrame([(*r, "") for r in rows], "page_id long, url string, html string, text string")
    return {r.page_id: (r.text, r.n_chars) for r in main_text(pages).collect()}


def test_markup(spark):
    text = "A & B\nFirst one.\nSecond line here é.\nThird <p>"
    found = texts(spark, [(1, "http://a.example/x", ARTICLE), (2, None, None), (3, "http://a.example/y", "")])
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_dropped_elements_without_closing_tags():
    after = "<article><p>Text</article>"
    assert blocks_of('<ul><li>x<li class="share">Share</ul>' + after) == ["Text"]
    assert blocks_of('<ul><li class="share">Share<ul><li>a<li>b</ul>more<li>Next</ul><p>End') == ["Next", "End"]
    assert blocks_of('<ul><li class="share">Share</li><li>Next</li></ul>') == ["Next"]
    assert blocks_of('<dl><dt class="share">Share<dd>Next</dl>') == ["Next"]
    assert blocks_of('<table><tr><td class="ad">Buy<table><tr><td>x</table><td>Cell<tr class="ad"><td>y</table><p>End') == ["Cell", "End"]


def test_shared_lines_go(spark):
    page = "<body><div>Welcome</div><p>{0}</p><div>Top stories</div><p>{0} more</p><p>Contact us</p>".format
    rows = [(i, f"http://b.example/{i}?q={i}", page(f"text {i}")) for i in range(3)]
    rows += [(7, "http://c.example/1", page("alone")), (8, "http://b.example/2", page("text 2"))]
    found = {k: v[0] for k, v in texts(spark, rows).items()}
    assert found[1] == "text 1\ntext 1 more"
    assert found[7] == "Welcome\nalone\nTop stories\nalone more\nContact us"
    assert len(found) == 5


def test_pages_with_and_without_an_article_are_neighbours(spark):
    """A page without one loses the lines it shares with articles' pages; a passage that two articles share stays."""
    page = "<body><div>Welcome</div><article><p>{}</p><p>Same passage</p></article><div>Contact us</div>".format
    plain = "<body><div>Welcome</div><p>two</p><div>Contact us</div>"
    rows = [(1, "http://e.example/1", page("one")), (2, "http://e.example/2", plain), (3, "http://e.example/3", page("three")),
            (4, "http://e.example/4", page("four"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: (r.text, r.n_shared) for r in main_text(pages).collect()}
    assert found == {1: ("one\nSame passage", 2), 2: ("two", 2), 3: ("three\nSame passage", 3), 4: ("four\nSame passage", 3)}


def test_comments_and_headlines_of_articles():
    page = """<article class="post comments-open"><header class="entry-header"><nav>Up</nav><h1 class="title">Big
      <i>News</i> &amp; more</h1><p>By Ann Lee</p></header><p>Text.</p><div class="post-header">Old <h2>Part</h2></div>
      <h3 class="section-header">Rest</h3><p>End.</p><article class="comment" id="c1"><p>Nice<article>!</article></article></article>
      <article class='comment'>First</article>"""
    assert blocks_of(page) == ["Big News & more", "Text.", "Part", "Rest", "End."]


def test_repeated_pages_keep_their_text(spark):
    """Equal neighbours, and two fetches of a page of which one has another line."""
    page = "<body><div>Welcome</div><p>{}</p><p>{}</p><div>Contact us</div>".format
    rows = [(i, f"http://d.example/a?copy={i}", page("one", "same")) for i in range(3)]
    rows += [(3, "http://d.example/b", page("two", "old")), (4, "http://d.example/b", page("two", "new")), (5, "http://d.example/c", page("x", "y"))]
    rows += [(6, None, page("no", "address")), (7, None, page("nor", "here"))]
    found = {k: v[0] for k, v in texts(spark, rows).items()}
    assert found == {0: "one\nsame", 1: "one\nsame", 2: "one\nsame", 3: "two\nold", 4: "two\nnew", 5: "x\ny",
                     6: "Welcome\nno\naddress\nContact us", 7: "Welcome\nnor\nhere\nContact us"}


def test_generated_pages_match_their_source():
    """Random pages are put together from known articles and surroundings; only the article's text may come out."""
    rng = random.Random(9)
    around = ['<nav><ul><li>{}</ul></nav>', '<div class="ad">{}</div>', '<aside><p>{}</aside>', '<script>{}</script>', '<!-- {} -->',
              '<footer>{}</footer>', '<form><label>{}</label></form>', '<section id="comments"><article>{}</article></section>']
    inside = ["<p>{}</p>", "<p>{}", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>", "<div><b>{}</b></div>"]
    noise = lambda n: "".join(rng.choice(around).format(f"noise {rng.randrange(99)}") for _ in range(rng.randrange(n)))
    for _ in range(200):
        lines = [f"line {i} of <text>" for i in range(rng.randrange(1, 9))]
        body = "".join(rng.choice(inside).format(line.replace("<", "&lt;")) + noise(2) for line in lines)
        assert blocks_of(f"<body>{noise(4)}<article>{body}</article>{noise(4)}</body>") == lines


def test_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert len(shared_lines(a, b)) == table[-1][-1]


def test_all_pages(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    rows = page_texts(spark, sf0001).collect()
    assert len(rows) == pages.count() and all(r.n_chars == len(r.text) > 0 for r in rows)
    assert main_text(pages.where("false")).count() == 0
