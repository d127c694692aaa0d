import math
from collections import defaultdict
from html import escape
from itertools import pairwise
from random import Random

from haulscope.llm.page_labels import with_junk_label
from haulscope.llm.queries import URL_RULES, url_verdicts
from haulscope.llm.url_filter import TemplateTreeSettings, classify_urls
from tests.llm.corpora import generate_random_text
from tests.support import to_multiset, make_df, read_source_rows, to_tuples

PAGES_SCHEMA = "page_id long, url string, is_bad boolean"
HTML_PAGES_SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://internet/x": ("internet", "/x", None, "allow"),
        "https://A.Example.NET/en/É?q#f": (
            "a.example.net",
            "/en/É",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://example.com/de/a\nb://c": (
            "example.com",
            "/de/a\nb://c",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://example.com?/de/": ("example.com", "", None, "allow"),
        "http://É.org/fr/#x": ("É.org", "/fr/", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, "allow"),
    }
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, url, None) for n, url in enumerate(cases)]
    )
    classified_df = classify_urls(pages_df, URL_RULES).orderBy("page_id")
    assert to_tuples(classified_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )


def test_templates_merge_variable_segments_and_isolate_bad_branches(cluster_like):
    users = [first + second for first in "abcdef" for second in "uvwxy"]
    urls = [
        (f"http://site.example/{user}/{section}/{number}.html", section == "promo")
        for number, user in enumerate(users)
        for section in ("posts", "photos", "notes", "promo")
    ]
    urls += [
        (f"http://site.example/newcomer/{section}/9.html", None)
        for section in ("promo", "posts")
    ]
    urls += [
        ("http://other.example/au/promo/1.html", None),
        ("http://once.example/a", True),
    ]
    urls += [(f"http://farm.example/{user}", True) for user in users]
    classified_df = classify_urls(
        make_df(cluster_like, PAGES_SCHEMA, [(n, *page) for n, page in enumerate(urls)])
    )
    assert to_multiset(classified_df, "template", "verdict") == {
        ("site.example/*/promo/*", "block"): 31,
        ("site.example/*/*/*", "allow"): 91,
        ("other.example/*/*/*", "allow"): 1,
        ("once.example/*", "allow"): 1,
        ("farm.example/*", "block"): 30,
    }


def test_id_segments_collapse_into_one_blockable_template(spark):
    urls = [(f"http://a.example/{n * 7919:012x}", True) for n in range(1, 21)]
    urls += [(f"http://a.example/page-{n}", False) for n in range(60)]
    classified_df = classify_urls(
        make_df(spark, PAGES_SCHEMA, [(n, *page) for n, page in enumerate(urls)])
    )
    assert to_multiset(classified_df.filter("verdict = 'block'"), "template") == {
        ("a.example/{id}",): 20
    }


def test_handles_edge_case_rows(spark, odd_corpus):
    classified_df = url_verdicts(spark, odd_corpus)
    assert sorted(to_tuples(classified_df, "page_id", "host", "path", "verdict")) == [
        (1, "www.example.net", "/en/1", "allow"),
        (2, "", "", "allow"),
        (3, "", "", "allow"),
        (4, "a.example.com", "/" + "deep/" * 5000, "allow"),
    ]


def compute_reference_templates(
    prefix: str, pages: list[tuple], level: int = 0
) -> dict[int, str]:
    """Map each page ID to its template, building the tree one level at a time.

    Each page is a ``(page_id, segments, label)`` tuple.
    """
    templates = {page[0]: prefix for page in pages if len(page[1]) == level}
    pages_by_segment = defaultdict(list)
    for page in pages:
        if len(page[1]) > level:
            pages_by_segment[page[1][level]].append(page)

    def count_labels(segments) -> tuple[int, int]:
        labels = [page[2] for segment in segments for page in pages_by_segment[segment]]
        return labels.count(True), len(labels) - labels.count(None)

    def z_score(segments, other_segments) -> float:
        (n_bad, n_labeled), (other_bad, other_labeled) = count_labels(
            segments
        ), count_labels(other_segments)
        pooled_rate = (n_bad + other_bad) / (n_labeled + other_labeled)
        if not other_labeled or pooled_rate in (0, 1):
            return 0
        std_error = math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / n_labeled + 1 / other_labeled)
        )
        return (n_bad / n_labeled - other_bad / other_labeled) / std_error

    total_bad, total_labeled = count_labels(pages_by_segment)
    sign, buckets, groups = (
        -1 if 2 * total_bad > total_labeled else 1,
        defaultdict(list),
        [],
    )
    for segment in pages_by_segment:
        n_bad, n_labeled = count_labels([segment])
        if (
            n_labeled >= 5
            and sign * z_score([segment], set(pages_by_segment) - {segment}) > 3
        ):
            buckets[100 * n_bad // n_labeled].append(segment)
    for prev_percent, percent in pairwise([None, *sorted(buckets)]):
        groups += (
            [[]]
            if prev_percent is None
            or z_score(buckets[percent], buckets[prev_percent]) > 3
            else []
        )
        groups[-1] += buckets[percent]
    branches = {f"{{{min(g)}+{len(g) - 1}}}" if len(g) > 1 else g[0]: g for g in groups}
    for branch, segments in (
        branches | {"*": set(pages_by_segment).difference(*groups)}
    ).items():
        if branch_pages := [
            page for segment in segments for page in pages_by_segment[segment]
        ]:
            templates |= compute_reference_templates(
                f"{prefix}/{branch}", branch_pages, level + 1
            )
    return templates


def test_template_tree_matches_level_by_level_reference(cluster_like):
    rng, pages = Random(1), []
    for page_id in range(4000):
        path = rng.choices("uvwxyzpq", k=rng.randrange(9))
        bad_rates = {
            (0, "u"): 0.5,
            (0, "v"): 0.5,
            (0, "w"): 0.95,
            (3, "x"): 0.9,
            (6, "y"): 0.9,
        }
        bad_rate = max(
            [
                0.02,
                *(
                    bad_rates.get(level_and_segment, 0)
                    for level_and_segment in enumerate(path)
                ),
            ]
        )
        pages.append((page_id, path, rng.random() < bad_rate if page_id % 9 else None))
    rows = [
        (n, "/".join(["http://a.example", *path]), is_bad) for n, path, is_bad in pages
    ]
    actual = dict(
        to_tuples(
            classify_urls(make_df(cluster_like, PAGES_SCHEMA, rows)),
            "page_id",
            "template",
        )
    )
    assert actual == compute_reference_templates("a.example", pages)
    assert {"a.example/{u+1}", "a.example/w", "a.example/*/*/*/x"} < set(
        actual.values()
    )


def test_blocks_bad_branch_at_any_depth(spark):
    urls = [
        (
            f"http://depth{depth}.example/{'a/' * depth}{section}/{slug}",
            section == "promo",
        )
        for depth in (1, 7, 300)
        for section in ("news", "help", "promo")
        for slug in "abcdefghij"
    ]
    classified_df = classify_urls(
        make_df(spark, PAGES_SCHEMA, [(n, *page) for n, page in enumerate(urls)])
    )
    assert to_multiset(
        classified_df.select(classified_df.path.contains("promo"), "verdict")
    ) == {
        (True, "block"): 30,
        (False, "allow"): 60,
    }


def test_bad_share_equal_to_threshold_is_allowed(spark):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, "http://a.example/", n < 2) for n in range(3)]
    )
    for threshold, verdict in [(0.625, "allow"), (0.624, "block")]:
        classified_df = classify_urls(
            pages_df,
            settings=TemplateTreeSettings(smoothing=1.0, reject_above=threshold),
        )
        assert to_multiset(classified_df, "bad_share", "verdict") == {
            (0.625, verdict): 3
        }


def test_junk_label_depends_only_on_main_content(spark):
    # The garbled text is synthetic test data.
    article = generate_random_text(Random(2), 60)
    garbled = "word%%% salad&amp;&amp;&amp; " * 30
    boilerplate = (
        f"<nav>Adult education</nav>{{}}<footer>We never send spam {garbled}</footer>"
    )
    expected_labels = {
        boilerplate.format(
            f"<p>{article} casino</p><script>'</p>{garbled}'</script>"
        ): False,
        boilerplate.format(
            f"<div>{garbled}</div><ARTICLE>{article}</ARTICLE>{garbled}"
        ): False,
        boilerplate.format(f"{article * 9}<main>{garbled}</main>"): True,
        boilerplate.format(article.upper()): True,
        boilerplate.format("again " * 50): True,
        f"stub <!-- {article}": True,
        f"<p>{article * 4000}": False,
        None: None,
    }
    pages_df = make_df(
        spark,
        HTML_PAGES_SCHEMA,
        [(n, None, html) for n, html in enumerate(expected_labels)],
    )
    actual = sorted(to_tuples(with_junk_label(pages_df), "page_id", "is_bad"))
    assert actual == list(enumerate(expected_labels.values()))


def test_unfetched_url_verdicts_match_human_labels_of_their_sections(
    spark, sample, sample_texts
):
    """Use the sample's quality labels as ground truth; neither the labeler nor the tree sees them."""
    sections = {0: ["tags", "print"], 1: ["news", "blog", "wiki", "docs"]}
    rows = []
    expected = {}
    for doc_id, quality in to_tuples(
        read_source_rows(sample, "labels"), "doc_id", "quality"
    ):
        url = f"http://site.example/{doc_id % 7}/{sections[quality][doc_id % len(sections[quality])]}/{doc_id}"
        rows.append(
            (
                doc_id,
                url,
                f"<p>{escape(sample_texts[doc_id])}</p>" if doc_id % 5 else None,
            )
        )
        expected[doc_id] = "allow" if quality else "block"
    classified_df = classify_urls(
        with_junk_label(make_df(spark, HTML_PAGES_SCHEMA, rows))
    ).filter("page_id % 5 = 0")
    verdicts = to_tuples(classified_df, "page_id", "verdict")
    assert all(verdict == expected[page_id] for page_id, verdict in verdicts)
    assert {verdict for _, verdict in verdicts} == {"allow", "block"}
