import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarmac.llm import queries
from tarmac.llm.bpe import BpeCodec, encode_documents, encode_texts
from tarmac.llm.byte_bpe import Vocabulary
from tarmac.llm.tokenizing import resolve_tokenizer_path
from tarmac.llm.transducer import Lexicon, compile_lexicon
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
)

TOKENIZER_PATH = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
VOCABULARY = Vocabulary(TOKENIZER_PATH)
TEXT_FRAGMENTS = [
    *" \n\t'sdl1!<\x1c\x85\xa0\u3000",
    "  ",
    "'re",
    "'ll",
    " the",
    "aaa",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map(
    "".join
)


@pytest.fixture(scope="module")
def mapped(tmp_path_factory):
    def build_lexicon(entries):
        path = tmp_path_factory.mktemp("lexicon") / "words.fst"
        path.write_bytes(compile_lexicon(entries))
        return Lexicon(str(path))

    return build_lexicon


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


WORD_STRATEGY = st.text("abé", max_size=5).map(str.encode)


@given(
    entries=st.dictionaries(WORD_STRATEGY, st.lists(st.integers(0, 2))),
    asked=st.lists(WORD_STRATEGY),
)
@settings(deadline=None)
def test_lexicon_lookup_finds_exactly_its_entries(mapped, entries, asked):
    asked = [*asked, *entries]
    is_known, ids = mapped(entries).look_up(pa.array(asked, pa.binary()))
    assert is_known.tolist() == [word in entries for word in asked]
    assert ids.to_pylist() == [entries[word] for word in asked if word in entries]


def test_lexicon_shares_arcs_for_common_suffixes(mapped):
    prefixes = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"alking": [8], b"alked": [9]}
    entries = {
        p + s: [i, *ids] for p, i in prefixes.items() for s, ids in suffixes.items()
    }
    assert mapped(entries).n_arcs == len("wtb" + "alk" + "ing" + "ed") + 1


def test_encode_matches_reference_tokenizer(mapped):
    lexicon = mapped(
        {word.encode(): library_ids(word) for word in (" the", "'s", "<|endoftext|>")}
    )

    @given(st.lists(st.none() | TEXT_STRATEGY, min_size=1, max_size=4))
    @settings(deadline=None, max_examples=600)
    def check_encoding(texts):
        actual = encode_texts(pa.array(texts, pa.string()), VOCABULARY, lexicon)
        assert actual.to_pylist() == list(map(library_ids, texts))

    check_encoding()


@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)), min_size=1)
)
@settings(deadline=None)
def test_decode_matches_reference_tokenizer_including_invalid_sequences(sequences):
    actual = VOCABULARY.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist()
    assert actual == [
        LIBRARY.decode(ids, skip_special_tokens=False) for ids in sequences
    ]


def test_encodes_edge_case_rows_and_very_long_words(spark):
    rng = random.Random(7)
    long_texts = [
        generate_text(rng, 100_000),
        generate_text(rng, 9_000).replace(" ", ""),
        "a" * 999,
        " " * 500,
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + long_texts), (None, "no id"), (4, "x")]
    expected = [(doc_id, ids := library_ids(text), len(ids)) for doc_id, text in rows]
    assert_same_rows(
        encode_documents(documents(spark, rows), TOKENIZER_PATH, lexicon_words=300),
        expected,
    )


def test_lexicon_contains_most_frequent_words(spark):
    docs = documents(spark, [(1, " often" * 5 + " twice" * 2 + " once")])
    codec = BpeCodec(docs, TOKENIZER_PATH, lexicon_words=1)
    assert_same_rows(
        docs.select(codec.decode(codec.encode("text"))), docs.select("text")
    )
    is_known, _ = Lexicon(codec.lexicon_path).look_up(
        pa.array([" often", " twice", " once"])
    )
    assert is_known.tolist() == [True, False, False]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(encode_documents(documents(spark, []), TOKENIZER_PATH)) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(resolve_tokenizer_path(queries.WORD_TOKENIZER))


def test_query_matches_reference_tokenizer(spark, tiny_dir, tmp_path):
    rows = [*read_sample_texts(tiny_dir), *enumerate(EDGE_CASE_TEXTS, start=-20)]
    expected = []
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for doc_id, text in rows:
        ids = library_ids(text)
        hash_inputs = ",".join(map(str, ids)), LIBRARY.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(s.encode()).hexdigest() for s in hash_inputs))
        )
    assert_same_rows(queries.bpe_round_trip(spark, str(tmp_path)), expected)
