import random
from collections import Counter
from itertools import combinations

from ringside.operators.fetches import current_pages
from ringside.operators.similar_sets import LshConfig, cluster_similar_sets
from ringside.operators.templates import drop_soft_errors, page_templates
from ringside.queries import discovery
from tests import plain
from tests.helpers import assert_rows_equal, create_input_df
from tests.samples import make_fetch


def reference_template_clusters(sets: dict[int, frozenset]) -> dict[int, int]:
    pairs = combinations(sets.items(), 2)
    similar_pairs = [
        (m, n) for (m, a), (n, b) in pairs if a and 10 * len(a & b) >= 9 * len(a | b)
    ]
    return {
        node: cluster
        for node, cluster, _ in plain.connected_components(
            [*zip(sets, sets), *similar_pairs]
        )
    }


def reference_templates(fetches: list[dict]) -> list[dict]:
    rows = {row["fetch_id"]: row for row in fetches if row["html"] is not None}
    tag_paths = {
        n: frozenset(
            tuple(a.name for a in e.lineage())
            for e in plain.parse_page(row["html"]).nodes[1:]
        )
        for n, row in sorted(rows.items(), reverse=True)
    }
    min_fetch_ids = {paths: n for n, paths in tag_paths.items()}
    clusters = reference_template_clusters(
        {n: paths for paths, n in min_fetch_ids.items()}
    )
    templates = {n: clusters[min_fetch_ids[paths]] for n, paths in tag_paths.items()}
    fetch_counts = Counter(templates.values())
    error_counts = Counter(
        templates[n] for n, row in rows.items() if (row["status"] or 0) >= 400
    )
    return [
        {"fetch_id": n, "n_paths": len(tag_paths[n]), "template_id": t}
        | {
            "soft_error": rows[n]["status"] in range(200, 300)
            and 2 * error_counts[t] > fetch_counts[t]
        }
        for n, t in templates.items()
    ]


def test_page_templates_match_all_pairs_reference(spark, data_dir, tables):
    expected = reference_templates(tables["fetched_pages"])
    assert any(row["soft_error"] for row in expected)
    assert_rows_equal(discovery.page_templates(spark, data_dir), expected)


def test_soft_error_does_not_replace_valid_page(spark):
    error_html = "<div><h2>Sorry</h2></div>"
    fetches = [
        make_fetch(1, "/a", "<p>Real</p>"),
        make_fetch(2, "/a", '<DIV class="x"><h2>Busy</h2><h2></h2>', 1),
        *(make_fetch(n, "/b", error_html, status=503) for n in (3, 4, 5)),
        make_fetch(6, "/c", error_html, status=None),
        *[make_fetch(7, "/d", "<p>Gone</p>", status=404)] * 3,
    ]
    fetches_df = create_input_df(spark, "fetched_pages", fetches)
    templates = page_templates(fetches_df)
    assert_rows_equal(templates, reference_templates(fetches))
    assert_rows_equal(
        current_pages(drop_soft_errors(fetches_df, templates)).select("fetch_id"),
        [(1,)],
    )


def test_finds_pairs_at_similarity_threshold_in_skewed_buckets(spark, as_if_large):
    """A large cluster shares its LSH buckets with pairs that are only similar to each other."""
    shared_items, sets = set(range(80)), [set()]
    sets += [shared_items | {1000 + n} for n in range(150)]
    for n in range(100):
        extra = set(range(10_000 + 100 * n, 10_010 + 100 * n))
        sets += [
            shared_items | extra,
            shared_items
            | extra
            | {item + 50 for item in extra}
            | ({-n} if n % 2 else extra),
        ]
    random.Random(0).shuffle(sets)
    sets_df = spark.createDataFrame(
        enumerate(map(sorted, sets)), "node long, items array<long>"
    )
    actual = dict(cluster_similar_sets(sets_df, LshConfig(page_size=16)).collect())
    expected = reference_template_clusters(dict(enumerate(sets)))
    assert len(set(expected.values())) == 152
    assert all(expected[node] == expected[cluster] for node, cluster in actual.items())
    assert actual.keys() == expected.keys() and len(set(actual.values())) <= 153
