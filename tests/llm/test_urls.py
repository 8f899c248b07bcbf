"""Tests for URL rules and the Bloom filter cascade. All hosts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from featuretable.llm import queries
from featuretable.llm.bloom import BloomCascade
from featuretable.llm.urls import apply_url_rules
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, make_df, get_physical_plan

RULES = [
    ("test", "/", "allow"),
    ("news.test", "/es/", "block"),
    ("news.test", "/es/", "block"),
    ("NEWS.test", "/es/open", "allow"),
    ("test", "/a/very/long/path/", "block"),
    ("tie.invalid", None, "allow"),
    ("tie.invalid", "", None),
    ("spam.invalid", "/fine", "allow"),
    (None, "", "block"),
]

CASES = [
    (
        "https://WWW.News.test/es/1?next=/x#y",
        "www.news.test",
        "/es/1",
        "news.test/es/",
        "block",
    ),
    (
        "https://news.test/es/opened",
        "news.test",
        "/es/opened",
        "news.test/es/open",
        "allow",
    ),
    ("https://news.test/ES/", "news.test", "/ES/", "test/", "allow"),
    ("https://fakenews.test/es/", "fakenews.test", "/es/", "test/", "allow"),
    (
        "https://news.test/a/very/long/path/",
        "news.test",
        "/a/very/long/path/",
        "test/a/very/long/path/",
        "block",
    ),
    ("https://news.test?to=http://spam.invalid/", "news.test", "", None, "allow"),
    ("ftp://tie.invalid#top", "tie.invalid", "", "tie.invalid", "block"),
    ("http://É.spam.invalid/x", "É.spam.invalid", "/x", None, "block"),
    ("http://É.spam.invalid/x", "É.spam.invalid", "/x", None, "block"),
    ("http://spam.invalid:8080/x", "spam.invalid:8080", "/x", None, "block"),
    ("http://www.spam.invalid./x", "www.spam.invalid.", "/x", None, "block"),
    (
        "http://news.test:1@Spam.invalid.:/x",
        "news.test:1@spam.invalid.:",
        "/x",
        None,
        "block",
    ),
    (
        "http://spam.invalid@other.invalid/x",
        "spam.invalid@other.invalid",
        "/x",
        None,
        "allow",
    ),
    ("http://[::1]:80/x", "[::1]:80", "/x", None, "allow"),
    ("http://news.test:80/es/", "news.test:80", "/es/", None, "allow"),
    (
        "http://spam.invalid/fine\n",
        "spam.invalid",
        "/fine\n",
        "spam.invalid/fine",
        "allow",
    ),
    (
        "http://" + "a." * 50_000 + "test/" + "p" * 100_000,
        "a." * 50_000 + "test",
        "/" + "p" * 100_000,
        "test/",
        "allow",
    ),
    ("news.test/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def judge(spark, urls, rules, **options):
    pages = with_conflicting_columns(
        make_df(spark, "url string", [(url,) for url in urls]), "Host", "verdict"
    )
    blocklist = (
        make_df(spark, "host string", [("spam.invalid",), (None,)]) if rules else None
    )
    return apply_url_rules(
        pages,
        make_df(spark, "host string, path string, verdict string", rules),
        blocklist,
        **options,
    )


@pytest.mark.parametrize("options", [{}, {"bits_per_key": 2}, {"max_bytes": 0}])
def test_longest_matching_rule_takes_precedence(spark, options):
    verdicts = judge(spark, [case[0] for case in CASES], RULES, **options)
    assert_rows_equal(
        verdicts.select("url", "host", "path", "rule", "verdict", "key"),
        [(*case, "extra") for case in CASES],
    )
    assert ("Join" in get_physical_plan(verdicts)) == ("max_bytes" in options)


def reference_verdict(url, rules, blocklist):
    host, path = re.match(r"[^:]*://([^/?#]*)([^?#]*)", url).groups()
    labels = host.lower().split(".")
    domains = {".".join(labels[start:]) for start in range(len(labels))}
    matches = {
        domain + path[:end] for domain in domains for end in range(1, len(path) + 1)
    } & rules.keys()
    longest_matches = [rule for rule in matches if len(rule) == max(map(len, matches))]
    valid_verdicts = [(rule, rules[rule]) for rule in longest_matches] or [
        (None, "block" if domains & blocklist else "allow")
    ]
    return [(host.lower(), path, *verdict) for verdict in valid_verdicts]


def test_job_matches_reference_with_multilevel_cascade(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    original_build = BloomCascade.build
    depths = []

    def build_undersized_cascade(members, universe, *_, **__):
        cascade = original_build(members, universe, bits_per_key=3)
        depths.append(len(cascade.levels))
        return cascade

    def generate_host():
        return ".".join(
            [*(f"h{rng.randrange(40)}" for _ in range(rng.choice([2, 2, 3]))), "test"]
        )

    def generate_path():
        return "/" + "".join(rng.choices("ab/", k=rng.randrange(4)))

    rules = {
        generate_host() + generate_path(): rng.choice(["allow", "block"])
        for _ in range(900)
    }
    blocklist = {generate_host() for _ in range(300)}
    urls = [
        f"http://{rng.choice(['', 'WWW.'])}{generate_host()}{generate_path()}{rng.choice(['', '?a/', '#b'])}"
        for _ in range(2000)
    ]
    make_df(spark, "page_id long, url string", enumerate(urls)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    monkeypatch.setattr(BloomCascade, "build", build_undersized_cascade)
    verdicts = sorted(
        queries.url_verdicts(spark, str(tmp_path), rules, blocklist).collect()
    )
    assert (
        max(depths) > 2
        and len({(row.rule is None, row.verdict) for row in verdicts}) == 4
    )
    assert all(
        row[1:] in reference_verdict(url, rules, blocklist)
        for row, url in zip(verdicts, urls, strict=True)
    )


def test_handles_empty_rules_and_empty_pages(spark):
    assert_rows_equal(
        judge(spark, ["http://a.test/"], []).select("rule", "verdict"),
        [(None, "allow")],
    )
    assert judge(spark, [], RULES).isEmpty()


def test_cascade_of_undersized_filters_is_exact_on_its_universe(spark):
    universe = spark.range(0, 30_000, 1, 2).toDF("key")
    cascade = BloomCascade.build(
        spark.range(0, 60_000, 29, 1).toDF("key"), universe, bits_per_key=4
    )
    assert len(cascade.levels) > 3
    flagged = universe.select("key", cascade.flags(F.array("key"))[0].alias("listed"))
    assert flagged.filter("listed != (key % 29 = 0)").isEmpty()
