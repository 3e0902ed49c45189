import random
import time

from stayline.llm.page_text import main_text, page_texts

# Made-up pages for these tests.
PROSE = "The river rose in the night, and by noon the lower road was gone. "


def test_an_article_keeps_its_short_lines_and_loses_its_surroundings():
    html = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav><div class="ad">{PROSE * 3}</div>
    <article><h1>Flood &amp; road</h1><p><b>{PROSE * 4}<br>Second&nbsp;row<p>On<i>ly</i> this.</p><ul><li>One</ul>
    <div class="comments"><p>{PROSE * 9}</p></div><section><p>End.</p></section></article>
    <div id="cookie-notice">We use cookies</div><footer>&copy; {PROSE * 2}</footer>"""
    assert main_text(html) == " ".join(f"Flood & road {PROSE * 4}Second row Only this. One End.".split())


def test_without_an_article_the_dense_region_is_kept():
    links = "".join(f"<div><a href={k}>Go {k}</a></div>" for k in range(12))
    html = f"<body><div>{links}</div><div><h2>Title</h2><p>{PROSE * 3}</p><p>Yes.</p><p>{PROSE * 2}</p></div><div>{links}</div>"
    assert main_text(html) == " ".join(f"Title {PROSE * 3} Yes. {PROSE * 2}".split())


def test_layout_names_around_the_article_do_not_hide_it():
    text = " ".join((PROSE * 3).split())
    for before, after in [
        ('<div class="content-sidebar-wrap"><main>', "</main></div>"), ('<div class="elementor-widget">', "</div>"), ('<div class="widget">', "</div>"),
        ('<form id="search"><article>', "</article></form>"), ('<article><div class="elementor-widget">', "</div></article>"),
    ]:
        assert main_text(f'<body><nav><a href=/>Home</a></nav>{before}<p>{PROSE * 3}</p>{after}<div class="ad">Buy</div>') == text


def test_paragraphs_in_divisions_of_their_own_stay():
    links = "".join(f"<div><a href={k}>Go {k}</a></div>" for k in range(5))
    html = f"<body><div>{links}</div><div><div><p>{PROSE * 5}</p></div><div><p>It was short.</p></div><section><p>{PROSE * 4}</p></section></div>"
    assert main_text(html) == " ".join(f"{PROSE * 5} It was short. {PROSE * 4}".split())


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (None, "v", "plain", "x"), (2, "w", "<div", "x"), (3, "a < b", "<p>a < b &lt;i&gt;</p" * 2, "x"),
            (4, "long", "<article>" + "<p>word</p>" * 30_000, "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {(r.page_id, r.url): r for r in page_texts(frame).collect()}
    assert len(got) == 6 and got[1, "u"].text == "" and got[None, "v"].text == "plain"
    assert got[3, "a < b"].text.startswith("a < b <i>")
    assert got[4, "long"].n_chars == 30_000 * 5 - 1
    assert page_texts(frame.limit(0)).collect() == []


def test_boxes_of_links_within_an_article_go_and_its_title_stays():
    links = "".join(f"<li><a href={k}>Another story {k}</a></li>" for k in range(6))
    html = f"""<article><header><h1>Flood</h1></header><p>{PROSE * 4}</p><div><h3>More</h3><ul>{links}</ul></div>
    <p>{PROSE * 2}<a href=/x>the map</a></p><div><a href=/t>tweet</a> <a href=/m>mail</a></div></article>"""
    assert main_text(html) == " ".join(f"Flood {PROSE * 4} {PROSE * 2}the map".split())


def test_broken_markup_never_fails():
    draw = random.Random(2)
    marks = ["<![foo[", "<![ x", "<![CDATA[ y ]]>", "<!", "<!-", "<!doctype", "<", ">", "</", "<p", "<a href='", "&#x;", "&amp", "]]>", "--", "<?", "<div>", "</div>", "words "]
    for _ in range(3000):
        assert isinstance(main_text("".join(draw.choices(marks, k=draw.randint(1, 12)))), str)
    assert main_text(f"<article><![endif]><p>{PROSE}</p><![foo[ x ></article>") == PROSE.strip()


def test_time_grows_with_the_open_tags():
    page = "<p><b>word " * 60_000
    start = time.monotonic()
    assert main_text(page).count("word") == 60_000
    assert time.monotonic() - start < 30
