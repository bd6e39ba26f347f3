from itertools import combinations, product

import pytest

from ringside.analytics.identities import resolve_fighter_identities
from ringside.operators.spelling import one_edit_pairs
from ringside.plans.publish import published_fights
from ringside.queries import analytics
from tests.helpers import assert_rows_equal, run_duckdb_query, create_input_df
from tests.samples import make_fight

# Synthetic mentions: (ground-truth identity, raw name, raw nickname, opponent, year).
MENTIONS = [
    ("axe", "Ann Alder", "Axe", "Opal", 2010),
    ("axe", "Ann Alder", "Axe", "Quinn", 2011),
    ("axe", "Ann Alder", "Axe", "Rosalind", 2013),
    ("axe", "ANN  ALDER", None, "Sy", 2012),
    ("axe", "Ann Aldder", "Axe", "Tamsin", 2014),
    ("axe", "Ann Alder", "Slip", "Ulla", 2012),
    ("namesake", "Ann Alder", "Bee", "Vesper", 2020),
    ("namesake", "Ann Alder", "Bee", "Wilhelmina", 2022),
    ("namesake", "Ann Alder", None, "Xiu", 2021),
    ("namesake", "Ann Alder", None, "Vesper", "unknown"),
    ("cy", "Cy Cedar", None, "Opal", 2015),
    ("cy", "Cy Cedar", None, "Quinn", 2016),
    ("cy", "Cy Cedr", None, "Yara", 2016),
    ("fought cy", "Ty Cedar", None, "Cy Cedar", 2017),
    ("long before cy", "Cy Cedars", None, "Zed", 1990),
    ("other nickname", "Ann Elder", "Owl", "Opal", 2011),
]


def create_fights_df(spark, mentions):
    rows = [
        make_fight(
            f"{n}",
            name_1=name,
            stage_name_1=nickname,
            name_2=opponent,
            date=f"May 1, {year}",
        )
        for n, (_, name, nickname, opponent, year) in enumerate(mentions)
    ]
    return published_fights(create_input_df(spark, "raw_fights", rows))


def collect_first_side_identities(identities_df):
    return {
        int(row.fight_link): row for row in identities_df.filter("side = 1").collect()
    }


@pytest.fixture(scope="module")
def resolved(spark):
    return resolve_fighter_identities(create_fights_df(spark, MENTIONS))


def test_one_edit_pairs_matches_brute_force_on_short_strings(spark):
    texts = sorted(
        "".join(t) for size in range(5) for t in product("aé🥊", repeat=size)
    )

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))

    result_df = one_edit_pairs(
        spark.createDataFrame([(t,) for t in [*texts, None]], "t string"), "t"
    )
    assert_rows_equal(
        result_df, [pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)]
    )


def test_merges_typos_and_separates_fighters_with_same_name(resolved):
    identities = collect_first_side_identities(resolved)
    for i, j in combinations(range(len(MENTIONS)), 2):
        has_same_id = identities[i].fighter_id == identities[j].fighter_id
        assert has_same_id == (MENTIONS[i][0] == MENTIONS[j][0]), (
            MENTIONS[i],
            MENTIONS[j],
        )
    assert identities[4].fighter_name == "Ann Alder"


def test_ids_are_stable_after_adding_earlier_and_later_fights(spark, resolved):
    all_mentions = [
        *MENTIONS,
        ("axe", "Ann Alder", "Axe", "Zed", 2009),
        ("cy", "Cy Cedar", None, "Zed", 2024),
    ]
    updated = collect_first_side_identities(
        resolve_fighter_identities(
            create_fights_df(spark, all_mentions), known=resolved
        )
    )
    prior_ids = {
        MENTIONS[n][0]: row.fighter_id
        for n, row in collect_first_side_identities(resolved).items()
    }
    assert [updated[n].fighter_id for n in range(len(all_mentions))] == [
        prior_ids[label] for label, *_ in all_mentions
    ]


def test_every_named_side_gets_one_id(spark, data_dir, duck):
    expected = [
        (row["fight_link"], side, row[f"name_{side}"], True)
        for row in run_duckdb_query(duck, "updated_fights")
        for side in (1, 2)
        if row[f"name_{side}"]
    ]
    result_df = analytics.resolve_fighter_identities(spark, data_dir)
    assert_rows_equal(
        result_df.selectExpr("fight_link", "side", "name", "fighter_id IS NOT NULL"),
        expected,
    )
