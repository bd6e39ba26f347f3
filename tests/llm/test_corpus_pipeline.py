import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ringside.llm import queries
from ringside.workspace import materialize
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import words


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir):
    docs = queries.read_corpus_table(spark, corpus_dir)
    outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, corpus_dir), name)
        assert result.dtypes == docs.dtypes
        docs = result
        outputs.append(docs.collect())
    high_quality, non_toxic, deduplicated, mixed = outputs

    def get_ids(rows) -> set[int]:
        return {row.doc_id for row in rows}

    def get_positive_ids(query) -> set[int]:
        return get_ids(query(spark, corpus_dir).filter("predicted = 1").collect())

    assert get_ids(high_quality) == get_positive_ids(queries.quality_scores)
    assert get_ids(non_toxic) == get_ids(high_quality) - get_positive_ids(
        queries.toxicity_scores
    )
    assert get_ids(deduplicated) == {
        group for _, _, group in brute_force.simhash_groups(non_toxic)
    }
    assert get_ids(mixed) < get_ids(deduplicated) < get_ids(non_toxic) < get_ids(
        high_quality
    ) and len(mixed) > len(get_ids(mixed))
    word_counts = [
        sum(len(words(row.text)) for row in rows) for rows in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], abs=10)
    assert all(row.n_chars == len(row.text) for row in mixed)

    tokenizer = SentencePieceProcessor(
        model_file=queries.vocabulary_path(queries.PIECE_MODEL)
    )
    encoded = [(row, tokenizer.encode(row.text, add_eos=True)) for row in mixed]
    assert_rows_equal(
        corpus_pipeline.run(spark, corpus_dir),
        [
            (row.doc_id, row.source, tokens, len(tokens), True)
            for row, tokens in encoded
        ],
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_edge_case_rows_and_empty_input(
    spark, data_root, odd_docs, no_docs, name, stage
):
    input_dir = str(data_root / "sf0.001")
    result = materialize(stage(spark, odd_docs, input_dir), name)
    if stage is corpus_pipeline.tokenize:
        assert result.count() == odd_docs.count()
        assert_rows_equal(result.filter("doc_id = 0"), [(0, "web", [2], 1, True)])
    else:
        assert result.dtypes == odd_docs.dtypes and not result.isEmpty()
        changed = set(result.collect()) - set(odd_docs.collect())
        assert len(changed) == (stage is corpus_pipeline.mix)
    assert_rows_equal(materialize(stage(spark, no_docs, input_dir), name), [])
