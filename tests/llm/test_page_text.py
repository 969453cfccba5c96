"""Main text of small pages that are made up for the tests."""

import random
from html import escape

import pytest

from geoprofile.llm.page_text import main_texts, read_page

PAGES = "page_id long, url string, html string"


def kept(html):
    return [b["text"] for b in read_page(html)[1] if not b["around"]]


@pytest.mark.parametrize(("html", "texts"), [
    (None, []),
    ("", []),
    ("plain  &amp; <b>bo</b>ld\n text", ["plain & bold text"]),
    ("<nav>Menu</nav><article><h1>T &eacute;</h1><p><b>One.<br><p>Two<br>lines</p></article><footer>End</footer>",
     ["T é", "One.", "Two lines"]),
    ("<title>T</title><script>var t='</p>'</script><style>p{}</style><p>a<!-- b --><p>c</p>", ["a", "c"]),
    ("<div id=top-nav>Menu</div><div class='post has-sidebar'><h2>T</h2>text<ul><li>a<li>b</ul></div>"
     "<div class=sidebar>Side</div><section id=comments><article>Nice</article></section>", ["T", "text", "a", "b"]),
    ("<form id=page><div class=banner><h1>T</h1></div><p>text</p></form>", ["T", "text"]),
    ("<main><h1>T</h1><p>text</p><aside>more</aside></main><p>after</p>", ["T", "text"]),
    ("<main><p>Path</p><article><h1>T</h1><div class=ad>Buy</div>x</article></main>", ["T", "x"]),
    ("<table><tr><td>a<td>b<tr><td>c</table>", ["a b", "c"]),
    ("<article><p>text</p><p cla", ["text"]),
    ("<![x[ y ]]><!doctype html><?php x ?><p>a &lt;b&gt; < c</p></div></p>", ["a <b> < c"]),
])
def test_blocks_of_a_page(html, texts):
    assert kept(html) == texts


def test_broken_pages_are_read():
    r = random.Random(1)
    pieces = ["<p>", "</p>", "<div", " class=x", ">", "<", "text ", "&am", "<!--", "-->", "<![", "]]>", "<script>", "</script>",
              "<li>", "<ul>", "'", '"', "<td>", "<article>", "</article>", "<h1>", "<!", "<?", "\x00", "</"]
    for _ in range(3000):
        read_page("".join(r.choices(pieces, k=r.randint(1, 15))))


def test_site_templates_go_and_the_rest_stays(rows):
    menu, notice = "<div class=x1>Start Shop Help</div>", "<div class=x2><p>We use <b>these</b>.</p></div>"
    data, want = [], {}
    for i in range(40):
        own = [f"Title {i}", f"Text {i} & more", "Under the usual license."]
        html = f"<title>{own[0]}</title>{menu}<div class=x3>" + "".join(f"<p>{escape(t)}</p>" for t in own) + f"{notice}</div>"
        data.append((i, f"https://Big.example/{i}" if i % 2 else f"http://big.example/{i}?a=/b", html))
        want[i] = own
    # Copies of one article are no template, nor is what two pages of a site share.
    copy = "<title>Copy</title><div class=x5><p>The same text.</p></div>"
    data += [(100 + i, "http://big.example/copy", copy) for i in range(30)]
    want |= {100 + i: ["The same text."] for i in range(30)}
    data += [(200 + i, f"http://small.example/{i}", f"<title>{i}</title>{menu}<p>{i}</p>") for i in range(2)]
    want |= {200 + i: ["Start Shop Help", str(i)] for i in range(2)}
    data += [(300 + i, None, f"<title>{i}</title>{menu}") for i in range(5)] + [(400, "http://big.example/", None)]
    want |= {300 + i: ["Start Shop Help"] for i in range(5)} | {400: []}
    got = main_texts(rows([(*d, "old", 1) for d in data], PAGES + ", text string, title int"))
    assert got.columns == ["page_id", "url", "title", "text"]
    assert {r.page_id: r.text for r in got.collect()} == {i: "\n\n".join(t) for i, t in want.items()}
    assert main_texts(rows([], PAGES)).collect() == []
