import random
import re

import pytest

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_noise_rows_and_columns,
)
from wordloom.llm import jobs
from wordloom.llm.suffix_dedup import PassageDedupConfig, remove_repeated_passages


def reference_passage_dedup(texts: dict, min_words: int = 50) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        words, repeated_positions = (text or "").encode().split(), set()
        for start in range(len(words) - min_words + 1):
            window = b" ".join(words[start : start + min_words])
            if window in seen:
                repeated_positions.update(range(start, start + min_words))
            seen.add(window)
        if repeated_positions:
            indent, *parts = re.split(r"(?<!\S)(?=\S)", text, flags=re.ASCII)
            text = indent + "".join(
                part for i, part in enumerate(parts) if i not in repeated_positions
            )
        rows.append((doc_id, text, len(repeated_positions)))
    return rows


def test_edge_case_documents_match_brute_force(spark):
    passage = generate_prose(1, 50)
    short_passage = generate_prose(2, 49)
    texts = [
        *EDGE_CASE_TEXTS,
        f"first {passage} and {short_passage} one",
        f"  é😀 {passage.replace(' ', '\t ')}\n\nwith {short_passage} two",
        passage,
        passage.upper(),
        generate_prose(3, 200),
        generate_prose(3, 200),
        f"{generate_prose(4, 70)} between {generate_prose(4, 70)}",
        "echo " * 300,
        f"{generate_prose(5, 100_000)} {passage}",
    ]
    result = sorted(
        remove_repeated_passages(
            add_noise_rows_and_columns(documents(spark, texts))
        ).collect()
    )
    assert [row[:3] for row in result] == reference_passage_dedup(
        dict(enumerate(texts))
    )
    assert [row.n_removed_words for row in result[10:]] == [
        0,
        50,
        50,
        0,
        0,
        200,
        70,
        299,
        50,
    ]
    [(start, end)] = result[11].removed
    assert texts[11][:start] + texts[11][end:] == f"  é😀 with {short_passage} two"


@pytest.mark.parametrize(
    "rule",
    [
        PassageDedupConfig(12, 3, max_run=10**6),
        PassageDedupConfig(12, 1, max_run=4),
        PassageDedupConfig(9, 9),
    ],
)
def test_finds_all_duplicates_among_many_near_matches(spark, like_a_cluster, rule):
    rng = random.Random(0)
    words = ["a", "a\x01"]
    texts = {n: " ".join(rng.choices(words, k=rng.randint(0, 70))) for n in range(60)}
    result_df = remove_repeated_passages(documents(spark, texts), rule)
    assert_same_rows(
        result_df.drop("removed"), reference_passage_dedup(texts, rule.min_words)
    )


def test_deduplicates_frequent_passage_with_one_text_scan(
    spark, like_a_cluster, tmp_path, capsys
):
    texts = {
        -n: f"{generate_prose(n, n % 30)} {generate_prose(0, 60)} {generate_prose(-n - 999, 20)}"
        for n in range(1, 300)
    }
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = jobs.passage_dedup(spark, str(tmp_path))
    assert sorted(row[:3] for row in result_df.collect()) == reference_passage_dedup(
        texts
    )
    result_df.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", final_plan)) == 1


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, medium_dir):
    texts = dict(
        collect_rows(jobs.read_corpus_table(spark, medium_dir).select("doc_id", "text"))
    )
    assert_same_rows(
        jobs.passage_dedup(spark, medium_dir).drop("removed"),
        reference_passage_dedup(texts),
    )
