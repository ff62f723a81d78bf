"""Main text of small pages made up for the test."""

from fieldops.llm.main_text import extract, main_text


def test_marked_article():
    page = ('<html><head><title>T</title><style>p{}</style><script>var a="</p><article>x";</script></head><body>'
            '<nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy a lot of '
            'things</div><article><h1>Head &amp; tail</h1><p><b>One\n  two.<br><p>To.</p><p></p>'
            '<div class="comments"><div>me too</div> and more</div><p>caf&eacute; &lt;b&gt; &am</article>'
            '<footer>&copy; all</footer>')
    assert main_text(page) == "Head & tail\nOne two.\nTo.\ncafé <b> &am"


def test_unmarked_page_keeps_the_dense_part():
    body = "".join(f"<p>{'plain words of the story ' * 5}{i}</p>" for i in range(4))
    page = f"<div><a href='x'>{'link text ' * 20}</a></div><div>short</div><hr><hr>{body}<div>tail</div>"
    lines = main_text(page).split("\n")
    assert sum("story" in x for x in lines) == 4 and not any("link" in x for x in lines)


def test_parts_beside_the_article_do_not_swallow_it():
    story = "<article><p>The story.<p>Its end.</article>"
    for page in (f'<div class="site has-sidebar">{story}</div>', f"<form><div>{story}</div></form>",
                 f'<div class="banner">{story}</div>', f'<p class="notice">Closed today<div>{story}</div>',
                 f'<ul><li class="menu">Home<li>News</ul>{story}', f'<span class="ad">Buy <b>now{story}'):
        assert main_text(page) == "The story.\nIts end.", page
    replies = '<div id="comments"><article>A reply.</article></div>'
    assert main_text(story + replies) == "The story.\nIts end."
    long = "<p>" + "plain words of the story " * 5
    assert main_text(f"<form><nav>Go home</nav>{long}{long}</form><div>All rights</div>").count("story") == 10


def test_unmarked_pages_of_short_lines_are_kept():
    menu = "<ul>" + "<li><a href='x'>Some other page</a></li>" * 5 + "</ul>"
    poem = [f"Line {i} of a poem" for i in range(12)]
    assert main_text(menu + "".join(f"<p>{x}</p>" for x in poem) + menu).split("\n")[:12] == poem
    assert main_text(menu + "<p>One short paragraph.</p>") == "One short paragraph."
    opening = ["Hello.", "Come in.", "Sit down.", "Listen.", "plain words of the story " * 9 + "end"]
    assert main_text(menu + "".join(f"<p>{x}</p>" for x in opening)).split("\n") == opening


def test_odd_pages(spark):
    rows = [(1, None, None, 0), (None, "u", "", 0), (2, "u", "<", 0), (2, "u", "<article>😀", 0), (3, "u", "<p " * 5000, 0)]
    got = extract(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert [(r.page_id, r.n_chars) for r in got][:2] == [(1, 0), (None, 0)]
    assert got[3].text == "😀" and got[3].n_chars == 1 and len(got) == 5
