from forkline.llm.html_text import extract_pages

ARTICLE = "<article><h1>Title &amp; more</h1><p><b>First  part.<br><p>Second &lt;b&gt;\n part</p><ul><li>one<li>two</ul></article>"
TEXT = "Title & more\n\nFirst part.\n\nSecond <b> part\n\none\n\ntwo"
AROUND = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div><div id='cookie-notice'>Cookies?</div>%s
<section class="comments-12"><p>A reader says much more than the article itself does, again and again.</p></section>
<aside>Side</aside><form>Your name</form><footer>&copy; all</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    page = AROUND % ARTICLE
    rows = [(1, "http://a/1", page), (2, "http://a/2", page.split("</article>")[0]), (3, None, None), (4, "http://b", ""),
            (5, "http://c", "just text &eacute;"), (6, "http://c", "<p>" * 2000 + "deep")]
    df = spark.createDataFrame([(*r, "old") for r in rows], "page_id int, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in extract_pages(df).collect()}
    assert found == {1: TEXT, 2: TEXT, 3: "", 4: "", 5: "just text é", 6: "deep"}
    assert extract_pages(df.limit(0)).count() == 0


def test_pages_follow_the_vote_of_their_host(spark):
    page = "<div class='post-%d'><p>%s</p></div><div class='legal'><p>%s</p></div>"
    rows = [(i, "http://h/", page % (i, "body " * 50, "terms")) for i in range(5)]
    rows.append((9, "http://h/", page % (9, "short body", "terms " * 50)))
    found = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[9] == "short body"
    assert found[0] == ("body " * 50).strip()


def test_headline_and_lead_outside_the_body_container(spark):
    body = "<div class=body><p>%s</p></div>" % ("body " * 50)
    pages = {
        "article": f"<body><article><h1>Title</h1><p>Lead</p>{body}<section class=more><p>End</p></section></article></body>",
        "post": f"<body><div class=post><h1>Title</h1><div class=lead>Lead</div>{body}<p>End</p></div><div class=legal>Terms</div></body>",
        "table": "<body><h1>Title</h1><p>Lead</p><table><tr><td>%s</td></tr></table><p>End</p><div><a href=x>Elsewhere</a></div></body>" % ("body " * 50),
    }
    df = spark.createDataFrame([(k, f"http://{k}/", p) for k, p in pages.items()], "page_id string, url string, html string")
    text = "\n\n".join(["Title", "Lead", ("body " * 50).strip(), "End"])
    assert {r["page_id"]: r["text"] for r in extract_pages(df).collect()} == dict.fromkeys(pages, text)


def test_marked_wrappers_of_the_article_stay(spark):
    body, ad = "body " * 50, "<div class=sidebar><p>Aside</p></div><form>Search</form>"
    comments = "<div id=comments><p>%s</p></div>" % ("A reader writes. " * 30)
    pages = {
        "class": f"<div class='content has-sidebar'><h1>Title</h1><p>{body}</p>{ad}</div>{comments}",
        "widget": f"<main><div class=elementor-widget-theme-post-content><h1>Title</h1><p>{body}</p></div>{ad}</main>",
        "form": f"<form id=aspnetForm><div class=social>Share</div><article><h1>Title</h1><p>{body}</p></article>{ad}{comments}</form>",
        "open": f"<div class='post comments-open'><article><h1>Title</h1><p>{body}</p></article></div>{ad}{comments}",
    }
    df = spark.createDataFrame([(k, f"http://{k}/", p) for k, p in pages.items()], "page_id string, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_pages(df).collect()} == dict.fromkeys(pages, "Title\n\n" + body.strip())


def test_long_comments_and_notices_beside_a_short_article(spark):
    # Made-up readers' comments, longer than the article.
    comments = "<div class=comments><h2>Replies</h2><article class=comment><p>%s</p></article></div>" % ("A reader writes. " * 60)
    notice = "<div id=cookie-notice><p>%s</p></div>" % ("We keep cookies. " * 40)
    article = "<h1>Title</h1><p>Short text.</p>"
    pages = {
        "two": f"<body><div><h1>Title</h1><p>Short text.</p></div>{comments}</body>",
        "inside": f"<body><article>{article}{comments}</article></body>",
        "notice": f"<body>{notice}<div>{article}</div></body>",
        "own header": f"<body><header><h1>Site</h1></header><article><header><p>By someone</p><h1>Title</h1></header><p>Short text.</p></article></body>",
    }
    df = spark.createDataFrame([(k, f"http://{k[:3]}/", p) for k, p in pages.items()], "page_id string, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_pages(df).collect()} == dict.fromkeys(pages, "Title\n\nShort text.")


def test_columns_of_the_input_stay(spark):
    df = spark.createDataFrame([(1, "http://a/", "<p>x", "h", 5, "w")], "page_id int, url string, html string, _host string, parts int, _winner string")
    row = extract_pages(df).first().asDict()
    assert row == {"page_id": 1, "url": "http://a/", "html": "<p>x", "_host": "h", "parts": 5, "_winner": "w", "text": "x", "container": ""}
