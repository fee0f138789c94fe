"""Tests for boilerplate removal, which drops lines by their page frequency within a site."""

from collections import Counter

from pyspark.sql.functions import col

from mealdesk.llm.boilerplate import (
    BoilerplateRule,
    drop_boilerplate,
    extract_host,
    pages_without_boilerplate,
)
from mealdesk.llm.columns import WHITE_SPACE
from tests.llm.corpus import (
    to_sorted_tuples,
    make_edge_case_documents,
    make_prose,
    table,
)


def reference_remove_boilerplate(rows, rule):
    def trim(line):
        return line.strip(WHITE_SPACE)

    pages_per_site = Counter(site for *_, site in rows)
    pages_per_line = Counter(
        (site, line)
        for _, text, site in rows
        for line in {*map(trim, (text or "").split("\n"))}
    )
    for doc_id, text, site in rows:
        lines = [] if text is None else text.split("\n")
        retained = [
            line
            for line in lines
            if not trim(line)
            or pages_per_line[site, trim(line)] < rule.min_pages
            or pages_per_line[site, trim(line)] / pages_per_site[site] <= rule.max_ratio
        ]
        yield doc_id, text and "\n".join(retained), site, len(lines), len(lines) - len(
            retained
        ), "extra"


def run_boilerplate_removal(spark, rows, rule):
    result = drop_boilerplate(table(spark, rows), "source", rule)
    return result.select(
        "doc_id", "text", "source", "n_lines", "n_dropped_lines", "page"
    ).collect()


def test_edge_case_pages_match_reference_implementation(spark):
    templates = [
        "Menu\n{}\n\nMenu",
        " Menu\r\n{}",
        "{}\nRare notice",
        "{}",
        "{}",
        "{}",
        "{}",
    ]
    rows = [
        (doc_id, text and templates[n % len(templates)].replace("{}", text), site)
        for n, (doc_id, text, site) in enumerate(make_edge_case_documents())
    ]
    rows += [(1, "Menu", "hot")] * 2 + [
        (2, make_prose(3, 20_000, line_words=2), "mirror")
    ] * 3
    rule = BoilerplateRule(max_ratio=0.15, min_pages=2)
    expected = list(reference_remove_boilerplate(rows, rule))
    assert sum(row[4] > 0 for row in expected) > 20
    assert to_sorted_tuples(
        run_boilerplate_removal(spark, rows, rule)
    ) == to_sorted_tuples(expected)


def test_drops_line_only_above_per_site_ratio(spark):
    sites = {"small": 7, "even": 8, "tiny": 3}
    rows = [
        (n, str(n) + "\nHome" * (n < 4), site)
        for site in sites
        for n in range(sites[site])
    ]
    changed = [
        row
        for row in run_boilerplate_removal(spark, rows, BoilerplateRule(0.5))
        if row.n_dropped_lines
    ]
    assert sorted((row.source, row.text) for row in changed) == [
        ("small", n) for n in "0123"
    ]


def test_duplicate_pages_can_be_counted_once(spark):
    rows = [(n, f"Story {min(n, 4)}\nHome", "site") for n in range(50)]
    by_row = run_boilerplate_removal(spark, rows, BoilerplateRule(0.5))
    by_text = run_boilerplate_removal(
        spark, rows, BoilerplateRule(0.5, copies_count_once=True)
    )
    assert {row.text for row in by_row if row.doc_id >= 4} == {""}
    assert sorted(row[:2] for row in by_text) == [
        (n, f"Story {min(n, 4)}") for n in range(50)
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_boilerplate_removal(spark, [], BoilerplateRule()) == []


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "HTTPS://user@WWW.Example.com:8080/a?b=c@d": "example.com",
        "http://blog.example.com#top": "blog.example.com",
        "not an address": None,
        None: None,
    }
    urls = table(spark, [(url,) for url in expected_hosts], "url string")
    assert (
        dict(urls.select("url", extract_host(col("url"))).collect()) == expected_hosts
    )


def test_removes_markup_and_boilerplate_from_web_pages(spark, tmp_path):
    html = (
        "<!DOCTYPE html><html><head><title>Title</title></head><script>x = '</p>'</script>"
        "<header><li><a href='/'>Home</a></li></header><!-- <p>hidden</p> -->"
        "<p>Story <B>{0}</B>: 1 < 2 &amp;lt; 3<br>End {0} &x; &amp<footer>&copy; Example</footer>"
    )
    rows = [(n, f"http://example.com/{n}", html.format(n)) for n in range(4)] + [
        (4, None, None)
    ]
    pages = table(spark, rows, "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    text = "Story {0}: 1 < 2 &lt; 3\nEnd {0} &x; &amp"
    expected = [(n, "example.com", text.format(n), 4, 2) for n in range(4)]
    actual = pages_without_boilerplate(spark, str(tmp_path)).collect()
    assert to_sorted_tuples(actual) == [*expected, (4, None, "", 1, 0)]
