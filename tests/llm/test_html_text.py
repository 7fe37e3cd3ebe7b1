"""Page rendering on small pages made up for the test."""

import html as entities
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.llm.html_text import extract_text, parse, render


def test_blocks_and_folded_space():
    assert render("<p>One\n  <b>two</b> three<p>four<br>five</p><div>six</div>seven") == "One two three\n\nfour\nfive\n\nsix\nseven"


def test_lists():
    page = "<ul><li>a<li>b<ol start=3><li>x</li><li>y<p>z</ol><li>c</ul>end"
    assert render(page) == "- a\n- b\n  3. x\n  4. y\n  \n     z\n- c\n\nend".replace("\n  \n", "\n     \n")


def test_table_cells_line_up():
    page = "<table><tr><th>Name<th>Qty<tr><td>Apple juice<td>3<tr><td colspan=2>Total<td>x</table>"
    assert render(page) == "Name         Qty\nApple juice  3\nTotal             x"


def test_hidden_text_stays_out():
    page = "<head><title>T</title><style>.ad, #x{display:none}</style></head><script>var a='</p>'</script><p hidden>1<p class='big ad'>2<p id=x>3<p style='DISPLAY: none'>4<!-- 5 --><p>6"
    assert render(page) == "6"


def test_head_ends_where_content_starts():
    assert render("<head><title>T</title><meta charset=utf-8>\n<p>one<p>two") == "one\n\ntwo"
    assert render("<html><head><title>T</title> plain <b>text</b>") == "plain text"
    assert render("<head><script>x</script><style>y</style>last") == "last"


def test_hiding_rules_for_other_media_do_not_count():
    def shown(css, given=""):
        return render(f"<style{given}>{css}</style><p class=nav>menu</p>") == "menu"

    assert shown("@media print{.nav{display:none}}") and shown(".nav{display:none}", " media=print")
    assert shown("@media (max-width: 600px){a{color:red}.nav{display:none}}") and shown("@media screen and (width < 40em){.nav{display:none}}")
    assert shown(".nav{display:none} @media (min-width:48em){.nav{display:block}}") and shown("@media not all and (min-width: 9px){.nav{display:none}}")
    assert not shown("@media print{a{color:red}} .nav{display:none}") and not shown("/* } */ @media screen, print{.nav, b{color:red; display:none}}")
    assert not shown("@media (min-width:600px) and (400px <= width <= 2000px){.nav{visibility:hidden}}") and not shown(".nav{display:none!important}.nav{display:block}")


def test_inline_styles_go_before_style_sheets():
    sheet = "<style>.x{display:none} .y{display:none!important} #z{display:block} p{display:none}</style>"
    assert render(sheet + "<p class=x style='display:block'>a<p class=y style='display:block'>b<p id=z>c<p>d") == "a\n\nc"
    assert render("<p style='--display:none'>a<p style='display:none;display:block'>b") == "a\n\nb"


def test_visible_children_of_hidden_blocks():
    assert render("<div style='visibility:hidden'>a<p>b<p style='visibility:visible'>c <b>d</b></div>e") == "c d\n\ne"
    assert render("<div style='display:none'>a<p style='display:block'>b</div>e") == "e"


def test_selectors_with_several_parts():
    def shown(selector):
        return "item" in render(f"<style>{selector}{{display:none}}</style><div class='menu top'><ul><li class=x id=n>item</ul></div>")

    assert not any(map(shown, [".menu .x", "div.menu.top li", "ul>li", ".menu > ul > #n", "* li", "b, UL .x", "li.x#n"]))
    assert all(map(shown, [".menu > .x", ".x .menu", "ol li", "li.y", ".x:hover", ".x + li", "> li", "ul > ", "b .x, i"]))


def test_cells_over_several_rows():
    page = "<table><tr><td rowspan=2>a<td>b<td rowspan=0>c<tr><td>d<tr><td>e<td>f</table>"
    assert render(page) == "a  b  c\n   d\ne  f"


def test_drawings_and_input_fields():
    assert render("<p>a<svg><title>t</title><defs><text>no</text></defs><text>b</text><text>c</text></svg>") == "a\nb\nc"
    assert render("Name<input value='Ann &amp; Bo'><input type=hidden value=k><input type=submit value=Send>") == "Name Ann & Bo Send"


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    assert render("<b>" * 40_000 + "<p>x" * 20_000).count("x") == 20_000
    assert time.process_time() - start < 5


def test_entities_and_preformatted():
    assert render("<pre>a  b\n c</pre>x &lt; y &amp; z") == "a  b\n c\n\nx < y & z"


def test_deep_nesting_and_broken_pages():
    assert render("<div>" * 20_000 + "deep") == "deep"
    assert render("<" * 5000) == "<" * 5000
    assert render("a<b title=\"open > c") == "a"
    assert render("") == ""


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<table>", "</table>", "<td>", "<tr>", "</td>", "<li>", "</ul>", "<ul>", "<ol>", "<b>", "</b>", "word", " ", "&amp;", "<br>", "</div>", "<div>"]), max_size=30))
def test_no_word_is_lost(parts):
    """Every word outside tags shows, whatever the order of tags."""
    assert render("".join(parts)).count("word") == parts.count("word")
    assert parse("".join(parts)).tag == "html" and entities.unescape("&amp;") == "&"


def test_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a", "own"), (1, "<p>a", "own"), (None, None, None), (3, "", "x"), (4, "<p>" + "w " * 200_000, "")], "page_id long, html string, text string")
    found = {(r.page_id, r.text if r.text is None else r.text[:3]) for r in extract_text(pages).collect()}
    assert found == {(1, "a"), (None, None), (3, ""), (4, "w w")}
    assert extract_text(pages.limit(0)).count() == 0
