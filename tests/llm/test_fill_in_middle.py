import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringside.llm import queries
from ringside.llm.boundary_set import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from ringside.llm.fill_in_middle import (
    InfillConfig,
    find_boundaries,
    fill_in_middle,
    restore_texts,
)
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    assert_columns_added,
    make_document,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
)

UNIT_PATTERNS = {
    "character": r"(?s).",
    "word": r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*+\n|[^\n]+",
}
ADDED_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "infill_text")


def reference_infill(doc: dict, config: InfillConfig, seed: int) -> tuple:
    text = doc["text"] or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    first_draw, second_draw, apply_draw, order_draw, *_ = (
        brute_force.seeded_random_ints(seed, doc["doc_id"])
    )
    if (
        not text
        or any(marker in text for marker in config.markers)
        or apply_draw % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    a, b = sorted(draw % (len(units) + 1) for draw in (first_draw, second_draw))
    prefix, middle, suffix = (
        "".join(part) for part in (units[:a], units[a:b], units[b:])
    )
    form = "spm" if order_draw % 100 < config.suffix_first_percent else "psm"
    parts = dict(zip("psm", map(str.__add__, config.markers, (prefix, suffix, middle))))
    return (
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(parts[letter] for letter in form),
    )


def test_query_matches_brute_force_without_shuffle(spark, tmp_path, documents):
    docs_with_markers = [
        make_document(10**6 + n, f"a <{'PSM'[n % 3]}> b") for n in range(20)
    ]
    documents = [*documents, *make_edge_case_documents(), *docs_with_markers]
    create_documents_df(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    columns = (
        "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256".split()
    )
    expected = []
    for doc in documents:
        *metadata, output = reference_infill(doc, InfillConfig("word", 50, 80), 42)
        digests = (
            sha256(text.encode()).hexdigest() for text in (output, doc["text"] or "")
        )
        expected.append(dict(zip(columns, (doc["doc_id"], *metadata, *digests))))
    examples = queries.infill_examples(spark, str(tmp_path))
    assert (
        "Exchange" not in get_physical_plan(examples)
        and get_physical_plan(examples).count("ArrowEvalPython") == 1
    )
    assert {row["form"] for row in expected} == {"plain", "psm", "spm"}
    assert_rows_equal(examples, expected)


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_edge_case_rows_round_trip(odd_docs, no_docs, unit):
    config = InfillConfig(unit, 100, 50, "<|pre'fix|>", "<|${suffix}|>", "<|\\middle|>")
    transformed = fill_in_middle(odd_docs, config, seed=7)
    assert_columns_added(transformed, odd_docs, *ADDED_COLUMNS)
    assert_rows_equal(
        restore_texts(transformed, config).select(*ADDED_COLUMNS, "restored_text"),
        [
            (*reference_infill(doc, config, 7), doc["text"] or "")
            for doc in make_edge_case_documents()
        ],
    )
    assert_rows_equal(restore_texts(fill_in_middle(no_docs, config), config), [])


def test_partial_markers_do_not_break_round_trip(spark):
    docs = create_documents_df(spark, make_documents(["<<P<S<M P> S>M>><"] * 300))
    restored = restore_texts(fill_in_middle(docs, InfillConfig("character", 100)))
    assert restored.filter("form != 'plain' AND restored_text = text").count() == 300
    assert restored.filter("middle_chars = 0").count() > 0


def test_select_matches_list_indexing_for_all_container_types():
    rng = np.random.default_rng(0)
    positions = np.arange(CHUNK_SIZE)
    chunk_masks = [
        rng.random(CHUNK_SIZE) < 0.01,
        rng.random(CHUNK_SIZE) < 0.4,
        positions < 0,
        positions % 5000 > 4000,
        positions >= 0,
        positions[:30_000] % 3 == 2,
    ]
    offsets = BoundarySet(chunk_masks)
    members = np.flatnonzero(np.concatenate(chunk_masks))
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
    ]
    assert list(map(type, offsets.containers)) == expected_types and offsets.keys == [
        0,
        1,
        3,
        4,
        5,
    ]
    edge_ranks = [
        rank + shift for rank in offsets.cardinalities[1:-1] for shift in (-1, 0)
    ]
    ranks = [*range(0, len(members), 7), *edge_ranks, len(members) - 1]
    assert [offsets.select(rank) for rank in ranks] == members[ranks].tolist()
    with pytest.raises(IndexError):
        offsets.select(len(members))


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
@settings(max_examples=60, deadline=None)
@given(
    st.sampled_from([0, CHUNK_SIZE - 4]), st.text(" \t\r\n\x0b\x1c\xa0a😀", max_size=8)
)
def test_boundaries_match_unit_end_offsets(unit, prefix_len, suffix):
    text = LONG_TEXT[:prefix_len] + suffix
    ends = [0, *(match.end() for match in re.finditer(UNIT_PATTERNS[unit], text))]
    offsets = find_boundaries(text, unit)
    assert len(offsets) == len(ends)
    assert [offsets.select(rank) for rank in range(len(ends))[-12:]] == ends[-12:]


@pytest.mark.parametrize(
    "options",
    [
        {"unit": "page"},
        {"percent": 101},
        {"prefix_marker": "<S>"},
        {"middle_marker": "##"},
    ],
)
def test_rejects_invalid_config(options):
    with pytest.raises(ValueError):
        InfillConfig(**options)
