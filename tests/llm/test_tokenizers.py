import random
from functools import partial
from hashlib import sha256

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from ringside.llm import piece_encoding, queries, token_counts
from ringside.llm.piece_encoding import MergeVocabulary, decode_pieces, encode_pieces
from ringside.llm.token_counts import (
    SegmentTokenCounter,
    count_in_chunks,
    count_tokens,
    load_tokenizer,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    assert_columns_added,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
)

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        "   ",
        " " * 70,
        "\n",
        "\r\n",
        "\t",
        "▁",
        "the",
        "ing",
        "a",
        "a" * 70,
        "'ll",
    ),
    *(
        "'",
        "l",
        "12345",
        "...",
        "!",
        "é",
        "İ",
        "漢字",
        "😀",
        "\x00",
        "<|endoftext|>",
        "<|",
        "<s>",
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=300).map(
    "".join
)


@pytest.fixture(scope="module")
def model_path():
    return queries.vocabulary_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def vocabulary(library):
    return MergeVocabulary(library)


@pytest.fixture(scope="module", params=VOCABULARIES)
def counting(request):
    """Return a vocabulary path, its tokenizer, and an unchunked reference token counter."""
    path = queries.vocabulary_path(request.param)
    if path.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    return path, load_tokenizer(path), lambda text: len(encode(text))


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
@example([""])
@example(["a" * 63, "a" * 64, "a" * 65, "therein" * 3000, " " * 5001])
def test_bpe_merges_match_sentencepiece(library, vocabulary, texts):
    token_ids = vocabulary.encode(list(map(library.normalize, texts)))
    assert token_ids.to_pylist() == library.encode(texts)


def test_consecutive_unknown_characters_become_one_unk_without_byte_fallback(library):
    vocabulary = MergeVocabulary(library)
    vocabulary.bytes[:] = library.unk_id()
    a_id = library.piece_to_id("a")
    assert vocabulary.encode(["\n\na\n", "\na"]).to_pylist() == [
        [0, a_id, 0],
        [0, a_id],
    ]


def test_round_trip_query(spark, corpus_dir, documents, library):
    def build_expected_row(doc: dict) -> dict:
        ids = library.encode(doc["text"], add_eos=True)
        return {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(library.decode(ids).encode()).hexdigest(),
        }

    assert_rows_equal(
        queries.piece_round_trips(spark, corpus_dir), map(build_expected_row, documents)
    )


def test_encodes_and_decodes_edge_case_rows(odd_docs, no_docs, model_path, library):
    decoded_df = decode_pieces(
        encode_pieces(odd_docs, model_path, add_bos=True), model_path
    )
    assert_columns_added(decoded_df, odd_docs, "token_ids", "decoded")
    ids = [
        [1, *library.encode(doc["text"] or ""), 2] for doc in make_edge_case_documents()
    ]
    assert_rows_equal(
        decoded_df.select("token_ids", "decoded"), zip(ids, library.decode(ids))
    )
    assert_rows_equal(decode_pieces(encode_pieces(no_docs, model_path), model_path), [])


def test_chunking_preserves_token_ids(spark, model_path, library, monkeypatch):
    monkeypatch.setattr(piece_encoding, "_PART_CHARS", 40)
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=3000)) for seed in range(5)
    ]
    encoded_df = encode_pieces(
        create_documents_df(spark, make_documents(texts)), model_path, add_eos=False
    )
    assert_rows_equal(
        encoded_df.select("doc_id", "token_ids"), enumerate(library.encode(texts))
    )


def test_handles_null_text_and_null_or_empty_token_ids(spark, model_path):
    docs = create_documents_df(spark, make_documents([None]))
    encoded_df = encode_pieces(docs, model_path, add_eos=False, with_decoded=True)
    assert_rows_equal(encoded_df.select("token_ids", "decoded"), [([], "")])
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, 264],)], "token_ids array<bigint>"
    )
    assert_rows_equal(
        decode_pieces(ids_df, model_path).select("decoded"), [("",), ("",), ("a",)]
    )


def test_mismatch_with_sentencepiece_fails_job(spark, model_path, library, monkeypatch):
    corrupted_vocabulary = MergeVocabulary(library)
    corrupted_vocabulary.neighbours[:] = False
    monkeypatch.setattr(
        piece_encoding, "MergeVocabulary", lambda _: corrupted_vocabulary
    )
    with pytest.raises(PythonException, match="does not reproduce"):
        encode_pieces(
            create_documents_df(spark, make_documents(["some words"])), model_path
        ).collect()


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(1, 150), st.integers(1, 80))
def test_chunked_count_matches_full_text_count(counting, text, chunk_size, overlap):
    _, tokenizer, reference_count = counting
    assert count_in_chunks(tokenizer, text * 5, chunk_size, overlap) == reference_count(
        text * 5
    )


def test_overlaps_widen_only_where_alignment_fails(counting, monkeypatch):
    _, tokenizer, reference_count = counting
    lengths, encode = [], tokenizer.encode
    monkeypatch.setattr(
        tokenizer, "encode", lambda text: lengths.append(len(text)) or encode(text)
    )
    assert count_in_chunks(tokenizer, LONG_TEXT, 2000, 200) == reference_count(
        LONG_TEXT
    )
    assert max(lengths) == 2200
    text = f"{LONG_TEXT[:50_000]} {'ab' * 3000} {LONG_TEXT[:50_000]}"
    assert count_in_chunks(tokenizer, text, 2000, 200) == reference_count(text)
    assert 6000 < max(lengths) < 20_000


@pytest.fixture(scope="module")
def byte_level():
    return load_tokenizer(queries.vocabulary_path(queries.COUNTING_TOKENIZER))


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
@example(["", "é", "  a", "a\xa0 \x85  b\u2003 c", " <|endoftext|>  <|endoftext|> "])
def test_segmented_count_matches_full_text_count(byte_level, texts):
    assert SegmentTokenCounter(byte_level)(texts).tolist() == byte_level.count(texts)


def test_splitting_before_spaces_preserves_counts_and_cache_is_bounded(
    byte_level, monkeypatch
):
    monkeypatch.setattr(token_counts, "_KNOWN_STRETCHES", 50)
    counter = SegmentTokenCounter(byte_level)
    for char in map(chr, range(0x3100)):
        texts = [f"a\n{char} \n\n{char}  b{char} 's {char} "]
        assert (
            counter(texts).tolist() == byte_level.count(texts)
            and len(counter._known) <= 50
        )


def test_splits_before_spaces_only_for_compatible_tokenizers(counting):
    path, tokenizer, _ = counting
    assert tokenizer.parts_before_spaces() == path.endswith(queries.COUNTING_TOKENIZER)
    if tokenizer.parts_before_spaces():
        for token in (AddedToken("of the"), AddedToken("<greedy>", rstrip=True)):
            modified_tokenizer = load_tokenizer(path)
            modified_tokenizer.library.add_tokens([token])
            assert not modified_tokenizer.parts_before_spaces()


def test_counts_tokens_in_edge_case_rows(odd_docs, no_docs, counting):
    path, _, reference_count = counting
    counts_df = count_tokens(odd_docs, path)
    assert_columns_added(counts_df, odd_docs, "n_tokens")
    expected = [
        (doc["doc_id"], reference_count(doc["text"] or ""))
        for doc in make_edge_case_documents()
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)
    assert_rows_equal(count_tokens(no_docs, path), [])


def test_token_count_query(spark, tmp_path):
    texts = [None, "é<|endoftext|>", " a" * 1024, " a" * 1025]
    create_documents_df(spark, make_documents(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(
        queries.token_counts(spark, str(tmp_path)),
        [
            (0, 0, 0, False),
            (1, 15, 2, False),
            (2, 2048, 1024, False),
            (3, 2050, 1025, True),
        ],
    )
