from collections import Counter
from html import unescape
from html.entities import html5
from html.parser import HTMLParser
from urllib.parse import urlsplit

from tests.compare import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    sorted_reprs,
    table,
    with_extra_columns,
)
from tracegap.llm import boilerplate, markup, queries

PAGES_SCHEMA = "page_id long, url string, text string"


def reference_visible_text(html):
    """Extract visible text with the standard library's HTML parser, one line per block."""

    class VisibleTextParser(HTMLParser):
        def handle_starttag(self, tag, _attributes):
            if tag in ("script", "style"):
                hidden_tags.append(tag)
            elif tag not in markup.INLINE_TAGS:
                blocks.append("")

        def handle_endtag(self, tag):
            if hidden_tags:
                hidden_tags.pop()
            elif tag not in markup.INLINE_TAGS:
                blocks.append("")

        def handle_data(self, data):
            blocks[-1] += "" if hidden_tags else data

    blocks = [""]
    hidden_tags = []
    parser = VisibleTextParser()
    parser.feed(html or "")
    parser.close()
    return html and "\n".join(block for block in blocks if block.strip()).strip("\n")


def reference_drop_boilerplate(rows, ratio, min_pages):
    pages = [
        (page_id, urlsplit(url or "").hostname, text) for page_id, url, text in rows
    ]
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in pages
        for line in {line.strip(" \t\r") for line in (text or "").split("\n")}
        if host and line
    )
    boilerplate_keys = {
        key
        for key, n in pages_per_line.items()
        if n >= min_pages and n / pages_per_host[key[0]] > ratio
    }
    results = []
    for page_id, host, text in pages:
        lines = [] if text is None else text.split("\n")
        kept_lines = [
            line
            for line in lines
            if (host, line.strip(" \t\r")) not in boilerplate_keys
        ]
        cleaned_text = None if text is None else "\n".join(kept_lines)
        results.append(
            (page_id, host, len(lines), len(lines) - len(kept_lines), cleaned_text)
        )
    return sorted_reprs(results)


def normalise_results(rows):
    return sorted_reprs(
        (r.page_id, r.host, r.n_lines, r.n_dropped, r.text) for r in rows
    )


def test_boilerplate_is_detected_per_host(spark):
    rows = [
        (1, "http://a.example/1", "Menu\nhalf\none\none\none"),
        (2, "https://A.example:8080/2", " Menu\r\nhalf\n\ntwo"),
        (3, "http://user@a.example?x=3", "Menu\nMenu"),
        (4, "http://a.example#4", "menu"),
        (5, "http://b.example/", "Menu\nfive"),
    ]
    result = boilerplate.drop_boilerplate(
        table(spark, PAGES_SCHEMA, rows), ratio=0.5, min_pages=2
    )
    assert collect_sorted_rows(result, "page_id", "n_dropped", "text") == [
        (1, 1, "half\none\none\none"),
        (2, 1, "half\n\ntwo"),
        (3, 2, ""),
        (4, 0, "menu"),
        (5, 0, "Menu\nfive"),
    ]


def test_edge_cases_match_reference(any_spark):
    many_lines = "\n".join(map(str, range(40_000)))
    rows = [(1, "http://a.example/", "same\n\nrow")] * 3 + [(2, None, "same")] * 3
    rows += [
        (3, "no host", "same"),
        (None, "http://a.example/", None),
        (4, "http://a.example/", ""),
    ]
    rows += [(n, "http://[::1]/", f"{many_lines}\nown {n}") for n in range(3)]
    df = with_extra_columns(
        table(any_spark, PAGES_SCHEMA, rows), "host", "line", "_site", "n_lines"
    )
    result = boilerplate.drop_boilerplate(df).collect()
    assert normalise_results(result) == reference_drop_boilerplate(rows, 0.1, 3)
    assert_columns_preserved(result, "line", "_site")
    assert boilerplate.drop_boilerplate(df.limit(0)).collect() == []


def test_visible_text_has_one_line_per_block(spark):
    cases = {
        '<p>a <B>b</B></p> <script>x="</p>"</script><!-- <p>c --><li>d<br>e': "a b\nd\ne",
        "1 < 2 &amp;lt; 3 &gt; 0<style>never closed": "1 < 2 &lt; 3 > 0",
        """<a title="x>y" rel='<'>z</a>'s<div a = ">">b<b-side>c""": "z's\nb\nc",
        None: None,
    }
    df = table(spark, "html string", [(html,) for html in cases])
    assert (
        dict(df.select("html", markup.extract_visible_text("html")).collect()) == cases
    )


def test_html_entity_decoding_matches_stdlib(spark):
    texts = [
        "&#39;&#x1F600;&#00065 &#X41&#150;&#0;&#xD800;&#99999999999999999999;&#xFEFF;&#;"
    ]
    texts += [
        "&copy2024 &notit; &unknown; AT&T && &amp;amp; &",
        " ".join(f"&{n}" for n in html5),
    ]
    df = table(spark, "html string", [(text,) for text in texts])
    decoded = dict(df.select("html", markup.extract_visible_text("html")).collect())
    assert decoded == {text: unescape(text) for text in texts}


def test_query_matches_reference_without_python_udfs(
    spark, odd_dir, odd_rows, stored_plans
):
    pages = odd_rows("pages", "page_id", "url", "html")
    rows = [
        (page_id, url, reference_visible_text(html)) for page_id, url, html in pages
    ]
    result = queries.site_line_dedup(spark, odd_dir)
    assert normalise_results(result.collect()) == reference_drop_boilerplate(
        rows, 0.1, 3
    )
    assert not any(
        "Python" in plan for plan in [*stored_plans, get_executed_plan(result)]
    )
