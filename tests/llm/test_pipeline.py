"""Tests that each stage of the corpus pipeline processes the output of the previous stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.rows import read_rows


def test_pipeline_applies_every_stage(spark, data_root, tmp_path, monkeypatch):
    tables = {
        name: read_rows(data_root / "sf0.001", name)
        for name in ("documents", "labels", "benchmark")
    }
    clean_ids = {
        label["doc_id"]
        for label in tables["labels"]
        if label["quality"] and not label["toxic"]
    }
    first, second = [
        row
        for row in tables["documents"]
        if row["doc_id"] in clean_ids and row["n_chars"] > 2000
    ][:2]
    # Add synthetic rows: low-quality text, a near duplicate, a leaked benchmark passage and an all-null row.
    low_quality_id = 1001
    near_duplicate_id = 1002
    contaminated_id = 1003
    tables["documents"] += [
        first | {"doc_id": low_quality_id, "text": first["text"].replace(" ", "%%% ")},
        first | {"doc_id": near_duplicate_id, "text": f"{first['text']} the"},
        second
        | {
            "doc_id": contaminated_id,
            "text": f"{second['text'][:1200]} {tables['benchmark'][0]['text']}",
        },
        dict.fromkeys(first),
    ]
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    stage_inputs = []

    def spy_on_stage(stage):
        def run(spark, docs, folder):
            assert docs.columns == list(first)
            stage_inputs.append(
                Counter(row.doc_id for row in docs.select("doc_id").collect())
            )
            return stage(spark, docs, folder)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()

    raw, filtered, deduplicated, decontaminated, mixed = stage_inputs
    assert (
        low_quality_id in raw - filtered
        and near_duplicate_id in filtered - deduplicated
        and contaminated_id in deduplicated - decontaminated
    )
    assert clean_ids <= filtered.keys() and len(decontaminated) > len(raw) / 2
    assert mixed.keys() <= decontaminated.keys() and set(mixed.values()) == {1, 2}
    assert Counter(row.doc_id for row in encoded) == mixed
