"""Main text of small made-up pages: templates, broken markup, consensus and odd rows."""

from marquee.llm.html_text import extract_main_text, main_text, page_blocks

BODY = "<h1>Head &amp; line</h1><p>First  paragraph with <b>bold</b> words&nbsp;and more text.<p>Second&#8212;one<br>goes on <a href='#'>here</a>.</p>"
TEXT = "Head & line\n\nFirst paragraph with bold words and more text.\n\nSecond—one goes on here."


def page(body, comments=""):
    return (
        f"<html><head><title>T</title></head><body><header><p>Site name</p></header><nav><ul><li><a href='/'>Home</a></ul></nav>"
        f"<div class='cookie-notice'>We use cookies</div><script>x='<p>no</p>'</script><!-- <p>no</p> --><div class='post-12'>{body}"
        f"<form><p>Your mail</p></form></div><div class='reader'>{comments}</div><aside>More</aside><footer>(c)</footer></body></html>"
    )


def test_main_text_by_consensus(spark):
    long_talk = "<p>" + "I have a lot to say about this. " * 40 + "</p>"
    rows = [(i, f"https://a.example/{i}?x=1", page(BODY), 5) for i in range(5)]
    rows += [
        (10, "http://a.example/x", page(BODY, long_talk), 5),
        (11, "http://b.example/", "<article>" + BODY + "<div class='comments'><p>Nice!</p></div></article>", 5),
        (12, None, None, 5), (13, "http://a.example/", "", 5), (14, "not a url", "just text & more", 5), (None, "http://a.example/", page("<p>Short.</p>"), 5),
        (15, "http://c.example/", "<p><b>Open.<br><p>Next one.</p>" + "<div>" * 2000, 5),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path int")
    got = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert len(got) == len(rows)
    assert all(got[i].text == TEXT and got[i].n_chars == len(TEXT) for i in [*range(5), 10, 11])
    assert [got[i].text for i in (12, 13, 14, None, 15)] == ["", "", "just text & more", "Short.", "Open.\n\nNext one."]


def test_blocks_keep_page_order():
    assert [b[1] for b in page_blocks("<div>a<p>b</p>c<span>d</span></div>e")] == ["a", "b", "cd", "e"]


def test_open_heads_and_empty_drawings_do_not_swallow_the_page():
    head = "<html><head><title>T</title><meta charset=utf-8><style>p {}</style>"
    assert main_text(f"{head}<body>{BODY}", None) == TEXT
    assert main_text(f"{head}<div>{BODY}</div>", None) == TEXT
    assert main_text(f"<body><svg class='x'/>{BODY}<svg><text>no</text></svg>", None) == TEXT


def test_names_alone_do_not_discard_the_article():
    side = "<div class='sidebar'><p>Other news</p></div>"
    for name in ("has-sidebar", "elementor-widget", "post has-comments"):
        assert main_text(f"<body><div class='{name}'><div>{BODY}</div>{side}</div>", None) == TEXT
    talk = "<div class='comments'><p>" + "I have a lot to say about this. " * 40 + "</p></div>"
    assert main_text(f"<body><div>{BODY}</div>{talk}", None) == TEXT


def test_attributes_are_read_one_by_one():
    for attribute in ("style='overflow:hidden'", "aria-hidden=false", "data-class='sidebar'", 'title="a > b"', "title=don't"):
        assert main_text(f"<body><div {attribute}>{BODY}</div>", None) == TEXT
    assert main_text(f"<body><div>{BODY}</div><div hidden><p>no</p></div><div class = 'ad'>no</div>", None) == TEXT
    assert main_text("<body><p title=don't>One.</p><p title='isn' t>Two.</p>", None) == "One.\n\nTwo."


def test_open_buttons_end_at_the_next_block():
    assert main_text(f"<body><button>Menu<div>{BODY}</div>", None) == TEXT
    assert main_text(f"<body><select><option>A<option>B<div>{BODY}<button><div>Send</div></button></div>", None) == TEXT
    assert main_text("<body><p>Press <button>this</button> now.</p>", None) == "Press now."


def test_heading_and_introduction_beside_the_text():
    more = "<p>" + "The article goes on for a while. " * 9 + "</p>"
    want = "Title\n\nFirst of all.\n\n" + ("The article goes on for a while. " * 9).strip()
    apart = f"<h1>Title</h1></header><div class='intro'><p>First of all.</p></div><div class='text'>{more}</div>"
    assert main_text(f"<body><article><header>{apart}</article>", None) == want
    assert main_text(f"<body><div class='page'><div>{apart.replace('</header>', '</div>')}</div><div class='reader'><p>Nice!</p></div>", None) == want
    site = f"<body><div class='logo'><h1>My site</h1></div><div class='text'><h2>Title</h2><p>First of all.</p>{more}</div>"
    assert main_text(site, None) == want


def test_long_broken_pages_take_one_pass():
    for piece in ("<button>", "<p title='", '<a href="x', "<select><option>", "<b =", "<svg /"):
        main_text(piece * 100_000, None)
