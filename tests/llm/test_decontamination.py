"""All benchmark items in these tests are synthetic."""

import random

import pyarrow as pa
from hypothesis import given, settings, strategies

from moraine.llm import jobs
from moraine.llm.decontamination import find_overlap
from moraine.llm.definitions import BENCHMARK_OVERLAP_SQL
from moraine.llm.suffix_automaton import SuffixAutomaton
from moraine.llm.tables import read_table
from tests.llm.support import (
    assert_matches_sql,
    collect_by_doc_id,
    make_document_table,
    documents,
    edge_case_texts,
    generate_prose,
    write_corpus,
)

ITEMS_SCHEMA = "item_id long, text string"


@settings(deadline=None, max_examples=300)
@given(
    strategies.lists(strategies.text("abc", max_size=12), max_size=5),
    strategies.text("abcd", max_size=30),
)
def test_suffix_automaton_finds_longest_matches(items, text):
    expected = {
        end: end - start
        for end in range(1, len(text) + 1)
        for start in reversed(range(end))
        if any(text[start:end] in item for item in items)
    }
    assert {
        end: length for end, _, length in SuffixAutomaton(items).matches(text)
    } == expected


def test_overlap_matches_reference_sql_regardless_of_block_size(
    spark, sample_dir, tmp_path
):
    rng = random.Random(0)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAé") + rng.choice([" ", "_", ".\n"]) for _ in range(n_words)
        )

    items = [
        *(random_text(size) for size in (4, 7, 7, 12, 13, 14, 30, 40, 60, 60)),
        None,
        "...",
        "SAME",
        "same",
    ]
    benchmark = pa.table(
        {"item_id": [2, 10, 10, 3, None, *range(95, 104)], "text": items}
    )
    texts = [*edge_case_texts(), *items, *(random_text(size) for size in range(80))]
    edge_case_dir = write_corpus(
        tmp_path, documents=make_document_table(texts), benchmark=benchmark
    )
    for data_dir in (sample_dir, edge_case_dir):
        assert_matches_sql(
            jobs.contamination_report(spark, data_dir), BENCHMARK_OVERLAP_SQL, data_dir
        )
    tables = [
        read_table(spark, edge_case_dir, name) for name in ("documents", "benchmark")
    ]
    assert collect_by_doc_id(
        find_overlap(*tables, block_chars=250)
    ) == collect_by_doc_id(find_overlap(*tables))


def test_removes_matched_spans_and_flags_contamination_by_coverage(spark):
    item = generate_prose(20, 1)
    texts = [
        f"😀 {generate_prose(379)} {item.upper()} End",
        f"{generate_prose(380)} {item}",
        " ".join(item.split()[:12]),
        None,
    ]
    results = collect_by_doc_id(
        find_overlap(
            documents(spark, texts), spark.createDataFrame([(7, item)], ITEMS_SCHEMA)
        )
    )
    expected_texts = [
        f"😀 {generate_prose(379)} . End",
        f"{generate_prose(380)} .",
        *texts[2:],
    ]
    assert [row["clean_text"] for row in results.values()] == expected_texts
    assert [row["contaminated"] for row in results.values()] == [
        False,
        True,
        False,
        False,
    ]
    assert (
        results[0]["longest_match"],
        results[0]["item_ids"],
        results[0]["found"],
    ) == (20, ["7"], "extra")


def test_empty_tables(spark):
    empty_benchmark_df = spark.createDataFrame([], ITEMS_SCHEMA)
    assert find_overlap(documents(spark, ["two words"]), empty_benchmark_df).select(
        "n_words", "n_hit"
    ).collect() == [(2, 0)]
    assert find_overlap(documents(spark, []), empty_benchmark_df).collect() == []
