from urllib.parse import urlsplit

import numpy as np
import pytest

from spinney.llm.queries import URL_RULES, url_verdicts
from spinney.llm.url_filter import UrlRule, filter_urls, extract_host_links, propagate
from tests.llm.samples import with_clashing_columns
from tests.support import (
    assert_rows_equal,
    collect,
    create_df,
    load,
    get_executed_plan,
    stage_figures,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
# All URLs are synthetic test data.
URL_CASES = [
    (
        "http://WWW.Example.COM/en/a?x=/y#z",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://bare.com?next=/en/", "bare.com", "", None, "allow"),
    ("://net/fr/x\ny", "net", "/fr/x\ny", "net/fr/", "block"),
    ("a://É.org:80/b://c.net/es/", "É.org:80", "/b://c.net/es/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_page_row(page_id, host, *targets):
    return (
        page_id,
        f"https://{host}/",
        "".join(f'<a rel=x href="https://{target}/a">' for target in targets),
    )


def test_longest_matching_rule_takes_precedence(spark):
    rows = [
        (page_id, case[0], "<a " * 50_000 if page_id else None)
        for page_id, case in enumerate(URL_CASES)
    ]
    pages = with_clashing_columns(
        create_df(spark, [*rows, rows[0], (None, None, "")], PAGE_SCHEMA)
    )
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(URL_CASES)]
    expected += [expected[0], (None, "", "", None, "allow")]
    assert_rows_equal(filter_urls(pages, URL_RULES).drop("trust", "distrust"), expected)


def test_extracts_only_cross_host_links(spark):
    html = """<A HREF='HTTP://B.test/x'><a href=//c.test?q><a href="/own"><a href="http://a.test/">
        <img src="http://d.test/"><a href="mailto:e.test"><a href="https://b.test">"""
    pages = create_df(
        spark, [(1, "http://a.test/", html), (2, None, html)], PAGE_SCHEMA
    )
    assert_rows_equal(
        extract_host_links(pages), [("a.test", "b.test"), ("a.test", "c.test")]
    )


def test_scores_match_exact_solution_on_graph_with_hub(spark, limit_rows):
    limit_rows(20)
    adjacency = np.random.default_rng(0).random((40, 40)) < 0.05
    adjacency[0], adjacency[:, 0] = True, True
    np.fill_diagonal(adjacency, False)
    links = create_df(
        spark,
        [(str(src), str(dst)) for src, dst in np.argwhere(adjacency)],
        "src string, dst string",
    )
    seeds = create_df(
        spark,
        [("1", 1.0, 0.0), ("2", 0.0, 1.0)],
        "host string, trust double, distrust double",
    )
    scores = sorted(
        collect(propagate(links, seeds, damping=0.2)), key=lambda row: int(row.host)
    )
    for seed, edges in ((1, adjacency), (2, adjacency.T)):
        damped_transitions = 0.2 * edges / edges.sum(axis=1, keepdims=True)
        expected = np.linalg.solve(np.eye(40) - damped_transitions.T, np.eye(40)[seed])
        assert np.abs([row[seed] for row in scores] - expected).sum() < 1e-3


def test_hosts_without_a_rule_are_classified_by_link_scores(spark):
    pages = [
        make_page_row(1, "feeder.test", "spam.test"),
        make_page_row(2, "good.test", "vouched.test"),
        make_page_row(3, "vouched.test", "listed.test"),
        make_page_row(4, "listed.test", "victim.test"),
        make_page_row(5, "victim.test"),
    ]
    rules = [UrlRule("block", "spam.test"), UrlRule("allow", "good.test")]
    seeds = create_df(
        spark, [("listed.test", 0.0, 1.0)], "host string, trust double, distrust double"
    )
    verdicts_df = filter_urls(
        create_df(spark, pages, PAGE_SCHEMA), rules, seeds, threshold=0.2, damping=0.5
    )
    verdicts = {row.page_id: row for row in collect(verdicts_df)}
    assert [verdicts[page_id].verdict for page_id in range(1, 6)] == [
        "block",
        "allow",
        "allow",
        "block",
        "allow",
    ]
    assert (verdicts[1].rule, verdicts[1].distrust) == (None, pytest.approx(0.5))


@pytest.mark.parametrize("unrelated", [0, 1000])
def test_unrelated_seeds_do_not_affect_verdicts(spark, unrelated):
    pages = [
        make_page_row(1, "a.test", "b.test"),
        make_page_row(2, "b.test", "c.test"),
        make_page_row(3, "c.test", "spam.test"),
    ]
    pages += [make_page_row(4 + i, f"{i}.spam.test") for i in range(unrelated)]
    verdicts_df = filter_urls(
        create_df(spark, pages, PAGE_SCHEMA), [UrlRule("block", "spam.test")]
    ).filter("page_id <= 3")
    expected = [(page_id, "block", 0.85 ** (4 - page_id)) for page_id in (1, 2, 3)]
    assert_rows_equal(verdicts_df.select("page_id", "verdict", "distrust"), expected)


def test_small_distrust_contributions_accumulate_to_block_host(spark):
    relays = [f"{i}.relay.test" for i in range(1000)]
    pages = [
        make_page_row(1, "hub.test", *relays),
        *(make_page_row(2, relay, "spam.test") for relay in relays),
    ]
    pages += [make_page_row(3, f"{i}.spam.test") for i in range(1000)]
    verdicts_df = filter_urls(
        create_df(spark, pages, PAGE_SCHEMA), [UrlRule("block", "spam.test")]
    ).filter("page_id = 1")
    assert_rows_equal(verdicts_df.select("verdict", "distrust"), [("block", 0.85**2)])


def test_propagation_stops_early_once_verdicts_are_final(spark, stored):
    pages = create_df(
        spark,
        [
            make_page_row(1, "a.test", "spam.test"),
            make_page_row(2, "spam.test", "a.test"),
        ],
        PAGE_SCHEMA,
    )
    verdicts_df = filter_urls(pages, [UrlRule("block", "spam.test")])
    assert_rows_equal(
        verdicts_df.select("page_id", "verdict"), [(1, "block"), (2, "block")]
    )
    assert sum(table.columns == ["kind", "host", "score"] for table in stored) <= 20


def test_early_stopping_verdicts_match_exact_solution(spark):
    adjacency = (np.random.default_rng(1).random((30, 30)) < 0.08) | np.roll(
        np.eye(30, dtype=bool), 1, axis=1
    )
    links = create_df(
        spark,
        [(str(src), str(dst)) for src, dst in np.argwhere(adjacency)],
        "src string, dst string",
    )
    seed_scores = np.column_stack([np.arange(30) < 4, np.arange(30) > 17]).astype(float)
    rows = [
        (str(host), *host_scores)
        for host, host_scores in enumerate(seed_scores.tolist())
    ]
    seeds = create_df(spark, rows, "host string, trust double, distrust double")
    trust, distrust = (
        np.linalg.solve(
            np.eye(30) - (0.5 * edges / edges.sum(axis=1, keepdims=True)).T, seed_vector
        )
        for edges, seed_vector in zip((adjacency, adjacency.T), seed_scores.T)
    )
    blocked_df = propagate(links, seeds, 0.5, threshold=0.4).filter(
        "distrust - trust >= 0.4"
    )
    assert_rows_equal(
        blocked_df.select("host"),
        [(str(host),) for host in np.flatnonzero(distrust - trust >= 0.4)],
    )


def test_additional_iterations_do_not_reshuffle_edges(spark, configure):
    configure(
        {"spark.spinney.broadcastRows": 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    links = spark.range(200**2).selectExpr(
        "md5(string(id DIV 200)) AS src", "md5(string(id % 200)) AS dst"
    )
    seeds = spark.range(200).selectExpr(
        "md5(string(id)) AS host", "1 / 200 AS trust", "0 AS distrust"
    )
    shuffle_sizes = []
    for iterations in (1, 3):
        with stage_figures(spark) as stages:
            propagate(links, seeds, damping=0.5, tolerance=1.1 * 0.5**iterations)
        shuffle_sizes.append(sum(stage.shuffled for stage in stages))
    assert shuffle_sizes[0] < shuffle_sizes[1] < 1.2 * shuffle_sizes[0]


def test_empty_pages_and_rules(spark):
    assert not collect(filter_urls(create_df(spark, [], PAGE_SCHEMA), []))


def test_url_verdicts_query_matches_reference(spark, given_tables):
    verdicts_df = url_verdicts(spark, given_tables)
    pages = load(given_tables, "pages")
    assert "Python" not in get_executed_plan(verdicts_df)
    for row, page in zip(sorted(collect(verdicts_df)), sorted(pages), strict=True):
        url = urlsplit(page.url)
        host_rules = [
            rule for rule in URL_RULES if f".{url.hostname}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if url.path.startswith(rule.path)]
        assert (row.host, row.path) == (url.hostname, url.path)
        if longest_rule := max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        ):
            assert (row.rule, row.verdict) == (
                longest_rule.host + longest_rule.path,
                longest_rule.verdict,
            )
        else:
            assert (row.rule, row.verdict == "block") == (
                None,
                row.distrust - row.trust >= 0.4,
            )
