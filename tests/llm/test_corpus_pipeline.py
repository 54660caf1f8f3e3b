import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from moraine.session import overridden
from tests.llm.support import (
    CLASHING_NAMES,
    make_document_table,
    edge_case_texts,
    generate_prose,
    write_corpus,
)

# A synthetic benchmark item, and documents designed to exercise each stage.
BENCHMARK_TEXT = generate_prose(20, 1000)
BENCHMARK = pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]})
PLANTED_DOCUMENTS = {
    "with menu": f"Home | News | Sport\n{generate_prose(100, 101)}",
    "only menu": generate_prose(100, 102).replace(" ", " | "),
    "copy once cleaned": generate_prose(100, 101),
    "near copy": f"{generate_prose(100, 101)} The end.",
    "contaminated": f"{generate_prose(100, 103)} {BENCHMARK_TEXT}",
    "touched": f"{generate_prose(600, 104)} {BENCHMARK_TEXT}",
}


def read_stage_rows(folder, name: str) -> list[dict]:
    table_dir = folder / name / (folder / name / "_COMPLETE").read_text()
    return [
        row
        for part_file in sorted(table_dir.glob("*.parquet"))
        for row in pq.read_table(part_file).to_pylist()
    ]


def test_applies_each_stage_and_skips_completed_stages_on_rerun(
    spark, tmp_path, monkeypatch
):
    texts = [
        *PLANTED_DOCUMENTS.values(),
        *(generate_prose(80, seed) for seed in range(30)),
        *edge_case_texts()[:-1],
        generate_prose(5000, 105),
    ]
    table = make_document_table(
        texts, source=[("a", "b", None)[i % 3] for i in range(len(texts))]
    )
    for name in (*CLASHING_NAMES, "position", "clean_text"):
        table = table.append_column(name, pa.array(["extra"] * len(texts)))
    data_dir = write_corpus(
        tmp_path / "data",
        documents=pa.concat_tables([table, table[7:8]]),
        benchmark=BENCHMARK,
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = (
            corpus_pipeline.run(spark, data_dir, str(tmp_path))
            .orderBy("start")
            .collect()
        )

    cleaned, deduplicated, decontaminated, mixed = (
        read_stage_rows(tmp_path, name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    clean_ids = [*range(6, 36), len(texts) - 1]
    assert sorted(row["doc_id"] for row in cleaned) == sorted(
        [0, 2, 3, 4, 5, 7, *clean_ids]
    )
    assert sorted(row["doc_id"] for row in deduplicated) == [0, 4, 5, *clean_ids]
    changed_texts = {0: generate_prose(100, 101), 5: f"{generate_prose(600, 104)} ."}
    assert {row["doc_id"]: row["text"] for row in decontaminated} == changed_texts | {
        doc_id: texts[doc_id] for doc_id in clean_ids
    }
    assert all(
        row["n_chars"] == len(row["text"])
        for row in decontaminated
        if row["doc_id"] in changed_texts
    )
    assert all(row in decontaminated for row in mixed) and len(
        {row["doc_id"] for row in mixed}
    ) < len(mixed)
    assert list(mixed[0]) == table.column_names and {
        mixed[0][name] for name in table.column_names[5:]
    } == {"extra"}
    assert [row.doc_id for row in result] == [row["doc_id"] for row in mixed]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, data_dir, str(tmp_path)).count() == len(result)


def test_empty_table(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=make_document_table([]), benchmark=BENCHMARK
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
