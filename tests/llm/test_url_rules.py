"""Rules on addresses, and decisions that reach an address's aliases."""

from __future__ import annotations

from railpulse.llm.url_rules import judge_pages


def verdicts(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, **options).collect()}


def test_longest_rule_wins(spark):
    got = verdicts(
        spark,
        [
            (1, "http://A.Example.com/en/1?q=/x", None),
            (2, "https://www.example.com/en/", ""),
            (3, "http://example.com", None),
            (4, "http://x.net/es/1#a", None),
            (5, "http://xnet/es/1", None),
            (6, None, None),
            (7, "example.com/en/1", None),
            (8, "http://example.com?u=http://b.net/es/", None),
        ],
    )
    assert got[1] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[2] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert got[3] == ("example.com", "", None, "allow")
    assert got[4] == ("x.net", "/es/1", "net/es/", "block")
    assert got[5] == ("xnet", "/es/1", None, "allow")
    assert got[6] == got[7] == ("", "", None, "allow")
    assert got[8] == ("example.com", "", None, "allow")


def test_aliases_of_a_blocked_address_are_blocked(spark):
    canonical = '<link href="{}" rel="canonical">'
    rows = [
        (1, "http://a.org/1", canonical.format("/2")),
        (2, "http://a.org/2", '<META http-equiv=refresh content="0; url=http://b.net/es/9">'),
        (3, "https://a.org/1#part", None),
        (4, "http://c.org/", canonical.format("http://b.net/fr/1")),
        (5, "http://d.org/", canonical.format("//c.org/")),
        (6, "http://d.com/", canonical.format("http://d.org/")),
        (7, "http://e.org/", None),
        (8, "http://f.org/", canonical.format("mailto:x")),
    ]
    redirects = spark.createDataFrame([("http://e.org", "http://b.net/es/9"), (None, "http://e.org")], "src string, dst string")
    got = {key: value[3] for key, value in verdicts(spark, rows, redirects=redirects).items()}
    # 4, 5 and 6 hang together, and an allow rule fits 6
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "block", 8: "allow"}


def test_no_pages(spark):
    assert verdicts(spark, []) == {}
