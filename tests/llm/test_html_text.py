import pytest

from tillroll.llm.html_text import extract_main_text, main_text

ARTICLE = "<h1>Tea &amp; cake</h1><p>First  paragraph\nof <b>the</b> article.<br><p>Second one, with <a href='/x'>a link</a>.</p>"


def test_article_without_its_surroundings():
    page = (
        "<html><head><title>no</title><style>p{}</style><script>var t='</p>';</script></head><body><nav><a>menu</a></nav>"
        f"<!-- no --><div class='ad'>buy</div><article>{ARTICLE}</article><aside>aside</aside>"
        "<div id='comments'><p>" + "a long reader comment " * 50 + "</p></div><footer>&copy; no</footer></body></html>"
    )
    assert main_text(page) == "Tea & cake\n\nFirst paragraph of the article.\n\nSecond one, with a link."


@pytest.mark.parametrize("frame", [
    "<form id='aspnetForm'>{}</form>", "<div class='content-sidebar-wrap'><main>{}</main></div>", "<div class='layout sidebar-right'>{}</div>",
])
def test_a_frame_around_the_article_is_not_furniture(frame):
    around = "<nav><a href='/'>menu</a></nav>", "<div class='sidebar'>more</div><form><p>sign up</p></form><div id='comments'><p>mine</p></div>"
    page = frame.format(f"{around[0]}<div>{ARTICLE}</div>{around[1]}")
    text = main_text(f"<body><div class='cookie-banner'><h1>Cookies</h1> ok?</div>{page}<footer>end</footer></body>")
    assert text == "Tea & cake\n\nFirst paragraph of the article.\n\nSecond one, with a link."


def test_density_finds_the_article_without_landmarks():
    links = "".join(f"<li><a href='/{i}'>link {i}</a></li>" for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><div class='x'>{ARTICLE}<p>{'More words here. ' * 20}</p></div></body>"
    text = main_text(page)
    assert text.startswith("Tea & cake\n\nFirst") and "link 3" not in text


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("<p>", ""), ("a < b", "a < b"), ("<div><p>x<p>y", "x\n\ny"), ("<p>cut &am", "cut &am"),
    ("<article><ul><li>a<li>b</ul></article>", "a\n\nb"), ("<p>x</p><script>var a = 1", "x"),
    ("<article class='no-sidebar'><p>kept</p></article>", "kept"), ("<article><p hidden>no</p><p>yes</p></article>", "yes"),
    ("<p>a<svg class='x>y' /> b</p><p>c</p>", "a b\n\nc"), ("<p>a<svg/>b<svg><path d='1'/><text>no</text></svg>c</p>", "abc"),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_deep_unclosed_tags_take_no_square_time():
    assert main_text("<b>" * 30_000 + "deep" + "</i>" * 30_000) == "deep"


def test_rows(spark):
    pages = spark.createDataFrame(
        [(1, "u", "<p>é</p>", 5), (1, "u", "<p>é</p>", 5), (None, None, None, None)], "page_id long, url string, html string, text int"
    )
    rows = sorted(map(tuple, extract_main_text(pages).collect()), key=str)
    assert rows == [(1, "u", "é", 1), (1, "u", "é", 1), (None, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
