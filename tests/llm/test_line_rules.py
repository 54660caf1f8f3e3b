import random

from pyspark.sql.functions import col

from moraine.llm import jobs
from moraine.llm.definitions import TEXT_MEASURES_SQL
from moraine.llm.line_rules import first_failed_rule, apply_line_rules
from tests.llm.support import (
    assert_matches_sql,
    collect_by_doc_id,
    make_document_table,
    documents,
    edge_case_texts,
    generate_prose,
    write_corpus,
)

# Synthetic web page lines, mapped to the first rule they fail (None if they pass).
LINE_RULE_CASES = {
    "Home | News | Sport | Weather": "navigation",
    "Shop > Garden > Tools.": "navigation",
    "  Back to top!": "navigation",
    "Copyright 2021 Example Ltd. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "a heading without an end": "punctuation",
    "WIN!! BIG!! TODAY!!": "punctuation",
    "cheap$$$ pills### here***.": "punctuation",
    'The sign said "come in."\r': None,
    "It rained. Then it stopped": None,
    "If a > b, the fee is $5 or 3%, whichever is the greater of the two.": None,
    "今日は晴れです。": None,
    "We went home.": None,
    " ": None,
}


def test_reports_first_failed_rule_per_line(spark):
    lines_df = spark.createDataFrame(
        [(line,) for line in LINE_RULE_CASES], "line string"
    )
    assert (
        dict(lines_df.select("line", first_failed_rule(col("line"))).collect())
        == LINE_RULE_CASES
    )


def test_documents_are_cleaned_before_quality_checks(spark):
    article = f"{generate_prose(60)}\n\n{generate_prose(60, 1)}"
    menu = generate_prose(200, 2).replace(" ", " | ")
    texts = [
        f"Home | News | Sport\n{article}\nAll rights reserved.",
        f"{menu}\n{article}",
        article,
        *edge_case_texts(),
    ]
    results = collect_by_doc_id(apply_line_rules(documents(spark, texts)))
    assert (
        results[0]["clean_text"]
        == results[1]["clean_text"]
        == results[2]["clean_text"]
        == article
    )
    assert (
        results[0]["failed_rules"] == ["navigation", "boilerplate"]
        and not results[1]["base_failed"]
    )
    assert [doc_id for doc_id, row in results.items() if row["kept"]] == [
        0,
        2,
        len(texts) - 1,
    ]
    assert results[3]["clean_text"] == "" and results[3]["computed"] == "extra"


def test_text_measures_match_reference_sql(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é#\t", "\n", "A "], k=size))
        for size in range(120)
    ]
    for data_dir in (
        sample_dir,
        write_corpus(
            tmp_path, documents=make_document_table([*edge_case_texts(), *random_texts])
        ),
    ):
        assert_matches_sql(
            jobs.line_cleaning_report(spark, data_dir), TEXT_MEASURES_SQL, data_dir
        )


def test_empty_table(spark):
    assert apply_line_rules(documents(spark, [])).collect() == []
