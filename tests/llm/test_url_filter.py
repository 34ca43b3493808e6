"""Tests for URL rules, URL parsing and the template tree. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pathcast.llm.queries import URL_RULES, label_pages
from pathcast.llm.url_filter import UrlRule, fit_template_tree
from tests.llm.corpus import generate_text
from tests.support import frame, values

PAGES_DDL = "page_id bigint, url string, bad boolean, node string, n int, host int"
PARTS_AND_RULES = {
    "https://WWW.Example.com/en/A?x=/#y": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/"),
    "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "x://net/fr/://b": ("net", "/fr/://b", "net/fr/"),
    "http://a.net/es": ("a.net", "/es", None),
    "http://É.com:80/\n": ("É.com:80", "/\n", None),
    "http://a.com?/": ("a.com", "", None),
    "a.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
    "http://deep.org" + "/a" * 50_000: ("deep.org", "/a" * 50_000, None),
}


def test_rules_apply_without_training_labels(spark):
    pages = frame(
        spark,
        PAGES_DDL,
        [(None, url, None, "mine", 7, 1) for url in PARTS_AND_RULES] * 2,
    )
    tree = fit_template_tree(pages.limit(0), F.col("bad"))
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    actual = values(
        tree.judge(pages, URL_RULES), "host", "path", "rule", "verdict", "node", "n"
    )
    expected = [
        (*p, verdicts.get(p[2], "allow"), "mine", 7) for p in PARTS_AND_RULES.values()
    ]
    assert Counter(actual) == Counter(expected * 2)
    assert tree.judge(pages.limit(0)).collect() == []


def test_templates_generalise_merge_and_are_smoothed(spark, tiny_slices):
    sections = {"bets": True, "pills": True, "news": False}
    examples = [
        (f"a.org/{s}/{'x' * n}", bad)
        for s, bad in sections.items()
        for n in range(1, 41)
    ]
    examples += [(f"a.org/docs/{n}.html", False) for n in range(40)] + [
        ("a.org/once", True)
    ]
    examples += [(f"b.org/bets/{n}/more/{n}", False) for n in range(39)] + [
        ("b.org", None)
    ]
    train_df = frame(
        spark,
        PAGES_DDL,
        [(n, f"http://{url}", bad) for n, (url, bad) in enumerate(examples)],
    )
    tree = fit_template_tree(train_df, F.col("bad"))

    a_org_prior = (81 + 2 * 81 / 200) / 163
    b_org_prior = 2 * 81 / 200 / 41
    expected = {
        "a.org/bets/unseen": ("/bets/*", "block", (80 + 2 * a_org_prior) / 82),
        "a.org/pills/x": ("/pills/*", "block", (80 + 2 * a_org_prior) / 82),
        "a.org/docs/777.html": ("/docs/{n}.html", "allow", 2 * a_org_prior / 42),
        "a.org/once": ("/*", "allow", (1 + 2 * a_org_prior) / 3),
        "a.org/": ("", "allow", a_org_prior),
        "b.org/bets/5/less/7": ("/bets/{n}/*/{n}", "allow", 2 * b_org_prior / 41),
        "b.org/bets/5/more/7/8": ("/bets/{n}/more/{n}/*", "allow", b_org_prior),
        "c.org/bets/x": ("/*/*", "allow", 0),
    }
    test_df = frame(
        spark, PAGES_DDL, [(n, f"http://{url}") for n, url in enumerate(expected)]
    )
    actual = values(tree.judge(test_df), "page_id", "template", "verdict", "purity")
    assert [row[1:] for row in actual] == [
        pytest.approx(row) for row in expected.values()
    ]


def test_path_segment_at_any_depth_can_determine_verdict(spark):
    deep_path = "/a/b/c" * 100
    sections = {"news": False, "spam": True}
    rows = [
        (0, f"http://a.org{deep_path}/{name}{deep_path}", bad)
        for name, bad in sections.items()
    ] * 50
    pages = frame(spark, PAGES_DDL, rows)
    tree = fit_template_tree(pages, F.col("bad"))
    assert set(values(tree.judge(pages), "bad", "verdict")) == {
        (False, "allow"),
        (True, "block"),
    }
    assert len(tree.rounds) == 2

    equal_length_rules = [
        UrlRule("allow", "a.org", "/"),
        UrlRule("block", "org", "/a/"),
    ]
    assert set(values(tree.judge(pages, equal_length_rules), "rule", "verdict")) == {
        ("org/a/", "block")
    }


def reference_template_tree(pages):
    """Recursively compute the template and purity of each ``(host, segments, bad)`` page."""
    templates, purities = [""] * len(pages), {}

    def get_labels(page_ids):
        return [pages[n][2] for n in page_ids if pages[n][2] is not None]

    def smoothed_purity(page_ids, prior):
        return (sum(get_labels(page_ids)) + 2 * prior) / (len(get_labels(page_ids)) + 2)

    def build_subtree(node, level, prior):
        terminal_ids = [n for n in node if len(pages[n][1]) == level]
        purities.update(
            dict.fromkeys(terminal_ids, smoothed_purity(terminal_ids, prior))
        )
        branches = defaultdict(list)
        children = defaultdict(list)
        for n in set(node) - set(terminal_ids):
            branches[pages[n][1][level]].append(n)
        for segment, branch in branches.items():
            expected = len(get_labels(branch)) * prior
            is_frequent = len(branch) >= 5
            excess_deviation = abs(sum(get_labels(branch)) - expected) - 3 * math.sqrt(
                expected * (1 - prior)
            )
            is_significant = is_frequent and expected and excess_deviation >= 0
            children[
                (
                    math.floor(smoothed_purity(branch, prior) / 0.2)
                    if is_significant
                    else "*"
                )
            ] += branch
            for n in branch:
                templates[n] += f"/{segment if is_frequent else '*'}"
        for child in children.values():
            build_subtree(child, level + 1, prior)

    all_ids = range(len(pages))
    for host in {page[0] for page in pages}:
        host_page_ids = [n for n in all_ids if pages[n][0] == host]
        build_subtree(
            host_page_ids,
            0,
            smoothed_purity(
                host_page_ids, sum(get_labels(all_ids)) / len(get_labels(all_ids))
            ),
        )
    return [(n, templates[n], pytest.approx(purities[n])) for n in all_ids]


def test_template_tree_matches_recursive_reference(spark):
    rng, pages = random.Random(11), []
    for _ in range(1500):
        segments = rng.choices("pqrstu", [9, 9, 9, 1, 0.3, 0.1], k=rng.randrange(9))
        bad_probability = (
            0.05 + 0.45 * (segments[1:2] == ["p"]) + 0.45 * (segments[4:5] == ["q"])
        )
        is_bad = None if rng.random() < 0.2 else rng.random() < bad_probability
        pages.append((rng.choice(["a.org", "a.org", "b.org"]), segments, is_bad))
    rows = [
        (n, "/".join(["x:/", host, *path]), bad)
        for n, (host, path, bad) in enumerate(pages)
    ]
    pages_df = frame(spark, PAGES_DDL, rows)
    tree = fit_template_tree(pages_df, F.col("bad"))
    assert values(
        tree.judge(pages_df), "page_id", "template", "purity"
    ) == reference_template_tree(pages)
    assert len(tree.rounds) > 2


def test_pages_are_labelled_by_visible_text(spark):
    labels_by_html = {
        f"<script>casino()</script><nav>ads</nav><p>{generate_text(1, 80)}</p><!-- spam -->": False,
        f"<p>{generate_text(1, 80)} Casino</p>": True,
        f"<style>{generate_text(1, 80)}</style><p>next to nothing</p>": True,
        "buy it now " * 50: True,
        " | ".join(generate_text(1, 80).split()): True,
        None: None,
    }
    pages = frame(spark, "url int, html string", enumerate(labels_by_html))
    assert values(label_pages(pages), "*") == list(enumerate(labels_by_html.values()))
