"""Main text of made-up pages."""

import time

from recordsync.llm.html_extract import extract_main_text, main_text

BODY = "<p>First  part, with a &lt;tag&gt; and more words to read.<br>Next line.<p>Second part, it is <b>bold</b>; and long enough too.</p>"
TEXT = "First part, with a <tag> and more words to read. Next line.\n\nSecond part, it is bold; and long enough too."


def test_article_without_furniture():
    page = f"""<!doctype html><html><head><title>No</title><style>p {{}}</style></head><body class="has-sidebar"><header>Site</header>
    <nav><ul><li><a href='/'>Home</a></ul></nav><div class="cookie-notice">We use cookies. Accept, please.</div><div class="ad">Buy, now!</div>
    <article><header><h1>A title</h1></header>{BODY}<!-- <p>no</p> --><script>var a = "<p>no</p>";</script></article>
    <aside>Also read: this, that.</aside><form><p>Your name, please.</p></form>
    <div id="comments"><p>A reader wrote this, and it is a long comment, with points. And so on.</p></div><footer>&copy; Me</footer></body></html>"""
    assert main_text(page) == f"A title\n\n{TEXT}"


def test_page_without_article_element():
    page = f"<body><ul><li><a href=a>One</a><li><a href=b>Two</a></ul><div class=text><h2>Title</h2>{BODY}</div><div><a href=c>More</a></div>"
    assert main_text(page) == f"Title\n\n{TEXT}"


def test_title_outside_the_body_of_the_text():
    for outer in ("article", "main", "div"):
        page = f"<body><ul><li><a href=a>One</a></ul><{outer}><h1>Title</h1><p>By me</p><div class=body><h2>Part</h2>{BODY}</div></{outer}></body>"
        assert main_text(page) == f"Title\n\nBy me\n\nPart\n\n{TEXT}"


def test_sections_of_unequal_length():
    for outer in ("article", "div"):
        page = f"<body><{outer}><h1>Title</h1><section>{BODY * 6}</section><section><h2>End</h2>{BODY}</section></{outer}></body>"
        assert main_text(page) == "\n\n".join(["Title", *[TEXT] * 6, "End", TEXT])


def test_article_directly_in_the_page():
    page = f"""<body><ul><li><a href=a>Home</a></ul><h1>Title</h1>{BODY * 3}<ul><li>one<li>two</ul><pre>x = 1</pre><table><tr><td>3<td>4</table>
    <h2>Sources</h2><ul><li><a href=b>A book</a></ul></body>"""
    assert main_text(page) == "\n\n".join(["Title", *[TEXT] * 3, "one", "two", "x = 1", "3", "4", "Sources", "A book"])


def test_unseen_elements_without_end_tag():
    for head in ("<head><meta charset=utf-8><title>No</title><style>p {}</style>", "<head><title>No</title><link href=a>", "<title>No</title>"):
        assert main_text(f"<!doctype html><html>{head}<body><article>{BODY}</article>") == TEXT
        assert main_text(f"<!doctype html><html>{head}<article>{BODY}</article>") == TEXT
    for empty in ("<svg/>", "<math />", "<svg class='a'/>", "<svg><path d=''>", "<object data=a>", "<script src='a.js'/>"):
        assert main_text(f"<article>{empty}{BODY}<svg><text>no</text></svg></article>") == TEXT
    assert main_text(f"<article><select-box>{BODY}</select-box></article>") == TEXT


def test_names_that_only_resemble_furniture():
    for name in ("layout no-sidebar", "with-sidebar", "sidebar", "header", "widget"):
        assert main_text(f"<body><div class='{name}'><article>{BODY}</article></div><div class=sidebar>Also, this.</div>") == TEXT
        assert main_text(f"<body><div class='{name}'><div>{BODY}</div></div><div class=sidebar>Also, this.</div>") == TEXT
    page = f"""<form id=all><article title="a hidden gem" data-role=menu>{BODY}<section id='social-history'><h2 id='related-work'>Work</h2>{BODY}</section>
    <h2 id=search>Search</h2>{BODY}<div class=related>Also, this.</div><p hidden>No.</p></article></form>"""
    assert main_text(page) == "\n\n".join([TEXT, "Work", TEXT, "Search", TEXT])


def test_long_comments_and_hidden_words():
    page = f"<main><article>{BODY}<p>See <span hidden>not <span>this</span> one</span>here.</p></article><div id=comments>{BODY * 5}</div></main>"
    assert main_text(page) == f"{TEXT}\n\nSee here."


def test_unseen_names_of_comments_and_notices():
    """Class names made up so that no list holds them whole."""
    for name in ("post-comments", "comments-list", "user_comments_box", "cookie-notice-bar", "gdpr-strip", "newsletter-box-2"):
        assert main_text(f"<body><div class='{name}'><p>{BODY * 2}</div><article>{BODY * 2}</article>") == f"{TEXT}\n\n{TEXT}"
        assert main_text(f"<body><article>{BODY * 2}</article><div><div class='x {name}'>{BODY * 2}</div></div>") == f"{TEXT}\n\n{TEXT}"
    for name in ("no-comments", "has-notice", "comments-open", "cookie-page"):
        assert main_text(f"<body class='{name}'><div class='{name}'><article>{BODY}<div class='cookie-recipes'>{BODY}</div></article></div>") == f"{TEXT}\n\n{TEXT}"
        assert main_text(f"<body><div class='{name}'><h1>Title</h1>{BODY}</div>") == f"Title\n\n{TEXT}"


def test_buttons():
    page = f"<article>{BODY}<p>Press <button type=button>OK</button> now.<p><button>Yes</button> means yes.</p><div><button>Share</button> <button>Like</button></div></article>"
    assert main_text(page) == f"{TEXT}\n\nPress OK now.\n\nYes means yes."


def test_unclosed_tags_cost_no_more_than_others():
    start = time.process_time()
    assert main_text("<div>word, " * 20_000 + "</p></i></b></x>" * 20_000).count("word,") == 20_000
    assert time.process_time() - start < 5


def test_odd_pages(spark):
    assert [main_text(x) for x in (None, "", "<p>", "<nav>a</nav>", "plain < text", "<script>x")] == ["", "", "", "", "plain < text", ""]
    assert main_text("<div>" * 3000 + "deep, text." + "</div>" * 3000) == "deep, text."
    rows = spark.createDataFrame([(1, "u", BODY, "old"), (None, None, None, None), (1, "u", BODY, "old")], "page_id int, url string, html string, text string")
    found = extract_main_text(rows).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, "u", TEXT), (None, None, ""), (1, "u", TEXT)], key=str)
    assert extract_main_text(rows.limit(0)).collect() == []
