"""Tests that token stores return exactly the token IDs the tokenizer produces for each full text."""

import os
from itertools import product
from pathlib import Path
from random import Random
from unittest.mock import Mock
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from billweave.llm import queries, tokenization
from billweave.llm.perfect_hash import PerfectHash
from billweave.llm.token_files import TokenReader
from billweave.llm.token_store import write_token_store
from billweave.llm.tokenization import Encoder, make_encoder_factory, is_byte_level_bpe
from tests.llm.corpus import documents, sort_rows, random_words, table
from tests.rows import LARGE_TABLE_SPARK_CONF


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)


def compute_reference_token_ids(tokenizer_file: Path, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_function_is_minimal_perfect_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    perfect_hash, size_bytes = PerfectHash.from_buffer(
        PerfectHash.build(keys).to_bytes()
    )
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * size_bytes < 6 * count + 1000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize(
    ("name", "by_pieces"),
    [(queries.TOKENIZER_NAME, True), ("word_bpe_49k.json", False)],
)
def test_encoder_matches_reference_tokenizer_on_full_texts(
    tokenizer_file, monkeypatch, name, by_pieces
):
    monkeypatch.setattr(tokenization, "_REMEMBERED_PIECES", 3000)
    rng = Random(0)
    path = tokenizer_file.with_name(name)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    alphabet = [
        *" " * 25,
        *"\n" * 6,
        *"aasteZ'''..,!1é中😀\0᠎​",
        "<|endoftext|>",
        *whitespace,
    ]
    tokenizer_json = path.read_text(encoding="utf-8")
    assert is_byte_level_bpe(tokenizer_json) == by_pieces
    encoder = Encoder(tokenizer_json, by_pieces)
    for count in (0, 1500, 1500, 1500):
        texts = [
            None,
            *(
                "".join(rng.choices(alphabet, k=rng.randrange(30)))
                for _ in range(count)
            ),
        ]
        assert encoder.encode(
            pa.array(texts, pa.string())
        ).to_arrow().to_pylist() == compute_reference_token_ids(path, texts)


def test_uncached_words_are_batched_and_tokenized_once(tokenizer_file):
    # Generate distinct synthetic words.
    words = [" " + "".join(letters) for letters in product("aeéstn中", repeat=4)]
    texts = ["".join(words), "".join(reversed(words))]
    encoder = Encoder(tokenizer_file.read_text(encoding="utf-8"), True)
    encoder._tokenizer = tokenizer_spy = Mock(wraps=encoder._tokenizer)
    for text, expected in zip(
        texts, compute_reference_token_ids(tokenizer_file, texts)
    ):
        assert encoder.encode(pa.array([text]))[0].tolist() == expected
    inputs = [
        input_text for call in tokenizer_spy.method_calls for input_text in call.args[0]
    ]
    assert "".join(inputs) == texts[0]
    assert len(inputs) < len(words) / 20


def test_tasks_on_same_worker_share_encoder(spark, tokenizer_file):
    get_encoder = make_encoder_factory(
        spark, tokenizer_file.read_text(encoding="utf-8")
    )

    def report_cache_size(batches):
        for _ in batches:
            yield pa.record_batch(
                {"worker": [os.getpid()], "pieces": [len(get_encoder()._known)]}
            )
            get_encoder().encode(pa.array(["word"]))

    num_tasks = 8 * spark.sparkContext.defaultParallelism
    cache_stats = (
        spark.range(num_tasks, numPartitions=num_tasks)
        .mapInArrow(report_cache_size, "worker long, pieces long")
        .collect()
    )
    assert (
        sum(row.pieces == 0 for row in cache_stats)
        == len({row.worker for row in cache_stats})
        < num_tasks
    )


def test_edge_case_rows_round_trip_across_multiple_shards_and_parts(
    spark, configure, tmp_path, tokenizer_file
):
    configure(LARGE_TABLE_SPARK_CONF)
    rng = Random(0)
    store_path = tmp_path / "token store"
    rows = [
        (rng.randrange(-(2**62), 2**62), " ".join(random_words(rng, 5)))
        for _ in range(200)
    ]
    rows += [(1, None), (2, ""), (3, "twice"), (3, "twice"), (3, "other")]
    rows += [(None, "a"), (None, "b"), (4, "long " * 500_000)]
    store = write_token_store(
        documents(spark, rows),
        str(store_path),
        tokenizer_file,
        end_id=70_000,
        keys_per_part=30,
    )
    keys, texts = zip(*rows)
    expected = [
        (key, [*ids, 70_000])
        for key, ids in zip(keys, compute_reference_token_ids(tokenizer_file, texts))
    ]
    (store_path / "payload" / "000000-of-a-lost-task.ids").write_bytes(b"half")

    fetched = sorted(store.fetch(store.keys()).collect(), key=lambda row: row.start)
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in fetched
    ) == sort_rows(expected)
    assert [row.doc_id for row in fetched] == [key for key, _ in sort_rows(expected)]
    assert [row.start for row in fetched] == np.cumsum(
        [0, *(row.n_tokens for row in fetched)]
    )[:-1].tolist()
    assert (
        store.fetch(
            table(
                spark, "doc_id long", [(2,), (2,), *((key,) for key in range(5, 500))]
            )
        ).count()
        == 1
    )

    reader = TokenReader(store_path.as_uri())
    assert all(reader[key].tolist() == ids for key, ids in expected[:202])
    for missing_key in range(5, 100):
        with pytest.raises(KeyError):
            reader[missing_key]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), str(store_path), tokenizer_file)


def test_empty_table_produces_empty_store(spark):
    assert queries.store_and_verify(documents(spark, [])).count() == 0


def test_shards_contain_raw_corpus_token_ids(
    spark, data_root, tmp_path, tokenizer_file
):
    data_dir = str(data_root / "sf0.001")
    summary_rows = sorted(
        queries.token_shards(spark, data_dir, str(tmp_path)).collect()
    )
    texts = [
        row.text for row in sorted(queries.read(spark, data_dir, "documents").collect())
    ]
    expected = [
        np.array([*ids, 0], "<u4")
        for ids in compute_reference_token_ids(tokenizer_file, texts)
    ]
    assert [(row.n_tokens, row.ids_crc32) for row in summary_rows] == [
        (len(ids), crc32(ids)) for ids in expected
    ]
    payload = b"".join(
        shard.read_bytes() for shard in sorted(tmp_path.glob("payload/*.ids"))
    )
    assert payload == np.concatenate(expected).astype("<u2").tobytes()
