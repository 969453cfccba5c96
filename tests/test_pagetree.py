"""The page reader on hand-written pages: one check per locating shape and
per rule about text nodes, plus markup that is broken on purpose.

All pages here are made up for the tests."""

import random
import time

from geoprofile.functions.pagetree import PageReader, read_page
from geoprofile.plans.rules import county_rules, zip_rules

PAGE = """<html><head><script>if(a<b){document.write("</p>")}</script></head><body>
<div class="content"><div><div class="alert alert-info"><a href="/city/A.html">Alpha &amp; Co, QA</a>
<a href="/city/B.html">Beta, QA</a><small>(62.6%)</small> <a href="/city/C.html">Gamma QA</a>
<a href="/county/Delta_County-QA.html">Delta County, QA</a></div><p>Zip code 00001-0001</p></div>
<div><b>Males:</b> </div>
<div><b>Males:</b>&nbsp;2,708&nbsp;<br/></div>
<div><b>Unemployed:</b> 5.0%<br/></div>
<div><b>Unemployment:</b> 7.1%<br/></div>
<div class="hgraph"><b>% of renters here:</b><table><tr><td>Here:</td><td>95.1%</td></tr>
<tr><td>State:</td><td>36.3%</td></tr></table></div>
<div><b>Salary/wage:</b><b>Ordinary dividends:</b><div class="hgraph"><table><tr><td>Z</td><td>$150,190</td></tr>
<tr><td>S</td><td>$58,505</td></tr></table></div></div>
<div><p><b><a href="#i">Estimated median household income in 2016:</a></b> </p><table>
<tr><td>Here:</td><td>$38,846</td></tr><tr><td>State:</td><td>$69,211</td></tr></table></div>
<div><ul><li><b>Travel time to work (commute) in zip code</b></li><li><span>144</span>Less than 5 minutes
<li><span>388</span>5 to 9 minutes</li><li class="text-center">Chart</li></ul></div>
<div><ul><li><b>Means of transportation to work in zip code</b></li>
<li><span class="badge alert-info">49.6%</span><span class="badge">94</span>Walked</li>
<li><span class="badge alert-info">16.6%</span><span class="badge">1,017</span>walked</li></ul></div>
<div><h3><b>Most commonly used house heating fuel:</b></h3><ul class="list-group">
<li class="list-group-item"><span>36.9%</span><b>Utility gas</b></li></ul></div>
<div><b>Fatal accident statistics in 2014:</b><ul><li><b>Fatalities:</b> 33</li></ul></div>
<div><b>Mean price in 2016:</b><div><b>Detached houses:</b><div class="hgraph"><table>
<tr><td>Z</td><td>$295,000</td></tr><tr><td>S</td><td>$254,000</td></tr></table></div></div>
<div><b>Mobile homes:</b></div></div>
<div><b>Nearest zip codes:</b><a href="/zips/00002-0002.html">00002-0002</a>, <a href="/zips/00001-0001.html">00001-0001</a> <a href="/map">map</a></div>
<div><p><b><font>Notable locations in zip code 00001-0001:</font></b>Liberty Hall <i>(Z)</i>, <a>Display</a> </p>
<p>No title here</p>
<p><b><font>Parks in zip code 00001-0001:</font></b>Oak Park <i>(1)</i>, Elm, Park <i>(2)</i>, <a>Display</a></p></div>
<p>Footer <b>unclosed &copy; 2016</div></body></html>"""


def hits():
    return read_page(PAGE, zip_rules())


def test_next_takes_first_anchor_with_text():
    h = hits()
    assert h["males"][0] == "\xa02,708\xa0"  # the first anchor is followed by blank text


def test_labels_are_case_sensitive_substrings():
    h = hits()
    assert h["unemployed"][0] == " 5.0%"
    assert h["unemployment"][0] == " 7.1%"


def test_wrap_chart_and_missing_chart():
    h = hits()
    assert (h["renters.local"][0], h["renters.state"][0]) == ("95.1%", "36.3%")
    # A label without its own chart takes the next sibling chart, as XPath's
    # following-sibling axis does.
    assert h["salary_wage.local"][0] == "$150,190"
    assert h["ordinary_dividends.state"][0] == "$58,505"


def test_up_reads_table_after_the_labels_parent():
    h = hits()
    assert (h["household_income.local"][0], h["household_income.state"][0]) == ("$38,846", "$69,211")


def test_list_shapes():
    h = hits()
    assert h["travel_time.label"] == ["Less than 5 minutes\n", "5 to 9 minutes"]
    assert h["travel_time.value"] == ["144", "388"]
    assert h["transportation.percent"] == ["49.6%", "16.6%"]
    assert h["transportation.value"] == ["94", "1,017"]
    assert h["heating_fuel.label"] == ["Utility gas"] and h["heating_fuel.value"] == ["36.9%"]
    assert h["accidents.label"] == ["Fatalities:"] and h["accidents.value"] == [" 33"]
    assert h["mean_price.label"] == ["Detached houses:", "Mobile homes:"]
    assert h["mean_price.local"] == ["$295,000"]


def test_header_and_links():
    h = hits()
    assert h["header.text"] == ["Alpha & Co, QA", "Beta, QA", "Gamma QA", "Delta County, QA"]
    assert h["header.small"][1] == "(62.6%)" and h["header.small"][0] is None
    assert h["nearest_zips.text"] == ["00002-0002", "00001-0001"]


def test_notable_skips_untitled_paragraphs():
    h = hits()
    assert h["notable.titles"] == [None, "Parks in zip code 00001-0001:"]
    assert h["notable.locations"][0] == "Liberty Hall "


def test_broken_and_empty_pages_never_raise():
    for page in ["", "<html", "<div><table><tr><td>x", "<<>>&&;</p></div></table>", "\x00" * 10,
                 "<!-- " + "x" * 1000]:
        assert isinstance(read_page(page, zip_rules()), dict)
    assert read_page(None, zip_rules()) == {}


COUNTY = """<section id="housing"><b>A:</b> 283,624<br/> <b>B:</b> 339,523<br/> <b>C:</b> 2,543<br/>
 <b>D:</b> 446,563 (it was 328,038 in 2000)</section><section id="races"><div><ul>
<li><b>White</b> (56.0%)</li><li><b>Other</b> (1.0%)</li></ul></div></section>
<section id="household-prices"><div><table><tr><td>County:</td><td>2.60</td></tr><tr><td>State:</td>
<td>2.50</td></tr></table></div><blockquote><div><b>Detached houses:</b><table><tr><td>County:</td>
<td>$770,000</td></tr><tr><td>State:</td><td>$420,000</td></tr></table></div></blockquote>
<b>With:</b> $880<br/> <b>Without:</b> $1,042<br/> <b>Source:</b> census</section>
<section id="housing"><b>ignored</b> 1</section>"""


def test_county_sections_count_blank_text_nodes():
    h = read_page(COUNTY, county_rules())
    text = h["sec.housing.text"]
    assert text[0] == " 283,624" and text[2] == " 339,523" and text[6].startswith(" 446,563")
    assert text[1].strip() == ""
    assert h["sec.races.div/ul/li"] == [" (56.0%)", " (1.0%)"]
    assert h["sec.races.div/ul/li/b"] == ["White", "Other"]
    assert h["sec.household-prices.div[1]/table/tr[2]/td[2]"] == ["2.50"]
    assert h["sec.household-prices.blockquote/div#n"] == ["1"]
    assert h["sec.household-prices.blockquote/div[1]/tr[1]"] == ["$770,000"]
    assert h["sec.household-prices.text"][-5] == " $880"


def test_page_cut_inside_a_tag_keeps_what_came_before():
    page = '<div><b>Males:</b> 12<br/></div><div><b>Unemployed:</b> 5.0%'
    whole = read_page(page, zip_rules())
    assert whole["males"] == [" 12"] and whole["unemployed"] == [" 5.0%"]
    for rest in ("<spa", '<a href="/x', "</li", "<br/", "<!-- note", "<!DOC"):
        assert read_page(page + rest, zip_rules()) == whole


def test_stray_brackets_and_quotes_are_text():
    page = """<div title="it"s"><b>Males:</b> 3 < 4 </ 5</div><div><b>Unemployed:</b> 5.0%</div>"""
    hits = read_page(page, zip_rules())
    assert hits["males"] == [" 3 < 4 </ 5"] and hits["unemployed"] == [" 5.0%"]


def test_tags_that_never_close_take_linear_time():
    for piece in ('<a href="x ', "<a '\"> ", "< ", "<!x ", "</ ", "<script "):
        started = time.process_time()
        read_page(piece * (1_000_000 // len(piece)), zip_rules(["males"]))
        assert time.process_time() - started < 10


def test_income_table_is_at_most_two_levels_up():
    page = """<div>%s<p><b><a>Estimated median household income in 2016:</a></b></p>%s
<table><tr><td>Here:</td><td>$1</td></tr><tr><td>State:</td><td>$2</td></tr></table></div>"""
    rules = zip_rules(["household_income"])
    assert read_page(page % ("", ""), rules) == {"household_income.local": ["$1"], "household_income.state": ["$2"]}
    assert read_page(page % ("<div>", "</div>"), rules) == {}


def test_blocks_without_a_wanted_label_stay_unread():
    page = "<body>%s<div><b>Males:</b> 12<br/></div></body>" % ("<div><b>Other:</b> <i>7</i></div>" * 100)
    reader = PageReader(zip_rules(["males"]))
    assert reader.read(page) == {"males": [" 12"]}
    assert len(reader.tree(page).texts) == 2


def test_unread_blocks_change_no_result():
    """Random markup, made up for the test, read with and without leaving blocks unread."""
    r = random.Random(5)
    pieces = ["<div>", "</div>", "<b>", "</b>", "<p>", "</p>", "<table><tr><td>Z</td><td>7</td></tr></table>", "<td>", "</td>",
              "<tr>", "Males:", "Mal", "es:", " 5", "&#77;ales:", "<br/>", "</i>", "<i>", "<!-- x -->", "<!x>", "<script>", "</script>",
              '<div class="hgraph">', "Salary/wage:", "<b'>", "<", "'", '<div x="/">', "<div/>", "<ul>", "<li>", "</ul>"]
    few, every = (PageReader(zip_rules(["males", "salary_wage"])) for _ in range(2))
    every.few = False
    for _ in range(20_000):
        page = "".join(r.choices(pieces, k=r.randint(3, 30)))
        assert few.read(page) == every.read(page), page


def test_blocks_of_a_known_form_are_not_read_again():
    """Only the first of many blocks that differ in their numbers goes through the whole reader."""
    reader = PageReader(zip_rules())
    page = "<html><body><div><b>Males:</b> {} people<br/></div></body></html>"
    assert reader.read(page.format("1,403")) == {"males": [" 1,403 people"]}
    reader.blocks.worked_out = None
    assert reader.read(page.format("$2 (5%)")) == {"males": [" $2 (5%) people"]}


def test_known_blocks_change_no_result():
    """Made-up pages: numbers, labels in number-like texts, one label in several places, cut markup."""
    rules = zip_rules() + [("share", "NEXT", "% of men", {})]
    blocks = ["<div><b>Males:</b> {}<br/></div>", "<div><b>{} Males:</b> 7</div>", "<div><b>{}% of men</b>{}</div>",
              "<div>Males: {}<b>x</b>{}</div>", "<p><b>Males:</b>{}</p>", "<div><b>{}</b> {} &amp; more</div>",
              "<div><b>Salary/wage:</b><div class='hgraph'><table><tr><td>Z</td><td>{}</td></tr>"
              "<tr><td>S</td><td>-{}</td></tr></table></div></div>", "<div><!-- {} > 5 --><b>Females:</b>{}</div>",
              "<div><ul><li><b>Travel time to work (commute) in zip code</b></li><li><span>{}</span>{} minutes</li></ul></div>"]
    numbers = ["1", " 2,403", "$5 (0.7%)", "-$12", "3%", "n/a", "", "&nbsp;4", "1999 Males:"]
    rng = random.Random(5)
    reader, plain = PageReader(rules), PageReader(rules)
    plain.blocks.usable = False
    for _ in range(3000):
        page = "".join(b.format(*rng.choices(numbers, k=2)) for b in rng.choices(blocks, k=rng.randint(1, 4)))
        page = f"<div class='hgraph'>{page}</div>" if rng.random() < 0.3 else page
        page = page[:rng.randint(1, len(page))] if rng.random() < 0.2 else page
        assert reader.read(page) == plain.read(page), page
