import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc
from tokenizers import Tokenizer

from tarmac.llm import queries, simple8b, tokenizing
from tarmac.llm.token_files import TokenFile, read_token_files, write_token_files
from tarmac.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
)

RUNS_STRATEGY = st.lists(st.tuples(st.integers(0, 64), st.integers(0, 700)), max_size=8)


@given(RUNS_STRATEGY, st.integers(0, 99))
@settings(deadline=None)
def test_simple8b_round_trips_each_block(runs, seed):
    rng = random.Random(seed)
    numbers = [rng.getrandbits(bits) for bits, count in runs for _ in range(count)]
    values = np.array(numbers, np.uint64).view(np.int64)
    words, offsets = simple8b.encode(values)
    blocks = [
        simple8b.decode(words[a:b]).tolist() for a, b in zip(offsets, offsets[1:])
    ]
    assert blocks == [
        values[i : i + 1024].tolist() for i in range(0, len(values), 1024)
    ]
    assert simple8b.decode(words).tolist() == values.tolist()


@pytest.mark.parametrize(
    "value, n_words",
    [(0, 1), (1, 2), (255, 18), (2**15 - 1, 30), (2**15, 40), (-100, 240)],
)
def test_selectors_pack_as_many_values_as_fit(value, n_words):
    assert len(simple8b.encode(np.full(120, value))[0]) == n_words


def test_token_files_store_all_rows_in_order_and_support_random_access(spark, tmp_path):
    rng = random.Random(5)
    lengths = [0, 1, 1024, 300_000, *(rng.randrange(900) for _ in range(60))]
    rows = [
        (i - 9, [rng.randrange(-1, 50_000) for _ in range(n)])
        for i, n in enumerate(lengths)
    ]
    rows = [(None, [7]), *rows, rows[-1], (2**62, None)]
    json_rows = [
        (doc_id, json.dumps(ids)) for doc_id, ids in rng.sample(rows, len(rows))
    ]

    def parse_token_ids(texts):
        return pa.array(map(json.loads, texts.to_pylist()), pa.list_(pa.int32()))

    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, json_rows), output_dir, parse_token_ids, ids_per_file=2_000
    )
    (tmp_path / "tokens" / "tokens-left-by-a-lost-task.s8b").write_bytes(b"cut off")
    starts = accumulate((len(ids or []) for _, ids in rows), initial=0)
    expected = [
        (doc_id, start, ids or []) for (doc_id, ids), start in zip(rows, starts)
    ]
    assert_same_rows(read_token_files(spark, output_dir), expected)

    index = spark.read.parquet(f"{output_dir}/index").orderBy(desc("n_ids")).collect()
    token_stream = [i for _, _, ids in expected for i in ids][index[0].start :]
    with TokenFile(f"{output_dir}/{index[0].file}") as file:
        assert (
            len(index) > 8
            and file.ids(5_000, 7_777).tolist() == token_stream[5_000:7_777]
        )
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(f"{output_dir}/tokens-left-by-a-lost-task.s8b")


def test_empty_input_returns_no_rows(spark, tmp_path):
    tokenize = tokenizing.make_tokenize_fn(
        spark, resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    write_token_files(documents(spark, []), str(tmp_path), tokenize)
    assert rows_of(read_token_files(spark, str(tmp_path))) == []


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_cached_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 9_000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = tokenizing._Encoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    assert encoder.by_word == (name == queries.WORD_TOKENIZER)
    fragments = [
        *" \n\x1c\x85\u0301\u030cJΣİ.,",
        "'s",
        "Th",
        "e",
        "<|endoftext|>",
        "<|Endoftext|>",
    ]
    text_strategy = st.lists(st.sampled_from(fragments) | st.text(max_size=4)).map(
        "".join
    )

    @given(st.lists(st.none() | text_strategy, min_size=1, max_size=4))
    @settings(deadline=None, max_examples=300)
    def assert_ids_match(batch):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert encoder.encode(pa.array(batch, pa.string())).to_pylist() == expected

    assert_ids_match()


def test_round_trip_query_matches_reference_tokenizer(spark, tiny_dir, tmp_path):
    edge_cases = enumerate(
        [*EDGE_CASE_TEXTS, generate_text(random.Random(6), 100_000)], start=-20
    )
    rows = sorted([*read_sample_texts(tiny_dir), *edge_cases])
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_same_rows(queries.token_file_round_trip(spark, str(tmp_path)), expected)
