import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.helpers import assert_same_rows, override_broadcast_limit, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, add_noise_rows_and_columns
from wordloom.llm import jobs, sketches
from wordloom.llm.quality import evaluate_quality
from wordloom.sources.tables import create_small_table


def make_grouped_docs_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_small_table(
        spark, rows_with_ids, "doc_id bigint, text string, lang string, source string"
    )


def reference_quality_metrics(text):
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_edge_case_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n\n \n \nx\nx \nx\r\nx",
        "# a*b $5 & 10% <|> ＃",
        generate_prose(1, 49),
        generate_prose(1, 50),
        f"{generate_prose(2, 25)} {generate_prose(3, 50)} {generate_prose(2, 25)}",
        f"{generate_prose(2, 25)} {generate_prose(3, 49)} {generate_prose(2, 25)}",
        # Enough trigrams to cause 32-bit hash collisions.
        " ".join(map(str, range(200_000))),
    ]
    quality_df = evaluate_quality(
        add_noise_rows_and_columns(
            make_grouped_docs_df(spark, [(text, None, None) for text in texts])
        )
    )
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        quality_df.drop("lang", "source"), [(*row, [], not row[-1]) for row in expected]
    )


def test_outliers_are_relative_to_peer_group(spark):
    def make_technical_text(seed):
        return generate_prose(seed, 80).replace("a ", "a* ").replace("o ", "o# ")

    def make_compound_text(seed):
        return generate_prose(seed, 80, ["schaft", "ungs", "keiten", "strich", "werke"])

    peers = [
        *((generate_prose(seed, 80), "en", "news") for seed in range(130)),
        *((make_technical_text(seed), "en", None) for seed in range(35)),
        *((make_compound_text(seed), "de", "news") for seed in range(35)),
    ]
    cases = {
        (make_technical_text(99), "en", "news"): ["symbol_rate"],
        (make_technical_text(99), "en", None): [],
        (make_compound_text(99), "en", "news"): ["word_length"],
        (generate_prose(99, 80), "de", "news"): ["word_length"],
        (make_compound_text(99), "de", "a rare source"): [],
        (make_compound_text(99), "a rare language", "news"): ["word_length"],
        (generate_prose(99, 80).replace(" ", "\nmore\n"), "en", "news"): [
            "dup_line_share"
        ],
    }
    with override_broadcast_limit(spark, 600):
        results = sorted(
            evaluate_quality(make_grouped_docs_df(spark, [*peers, *cases])).collect()
        )
    assert [row.outliers for row in results] == [[]] * len(peers) + list(cases.values())
    assert all(row.kept == (not row.outliers) for row in results)


def test_empty_input(spark):
    assert evaluate_quality(make_grouped_docs_df(spark, [])).count() == 0


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = [*np.random.default_rng(0).lognormal(0, 3, 900).tolist(), *[0.0] * 100]
    df = create_small_table(
        spark, list(enumerate([*values, None])), "id int, value double"
    )
    df = df.withColumns({"key": lit("k"), "part": col("id") % 7})
    merged_df = sketches.merge(
        sketches.build_quantile_sketch(df, ["key", "part"], "value"), ["key"]
    )
    assert_same_rows(merged_df, sketches.build_quantile_sketch(df, ["key"], "value"))
    [(_, n, *estimates)] = collect_rows(
        sketches.estimate_quantiles(merged_df, ["key"], low=0.05, mid=0.5, top=1.0)
    )
    exact = np.quantile(values, [0.05, 0.5, 1.0], method="inverted_cdf")
    assert n == 1000 and estimates == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)


def test_job_agrees_with_quality_labels(spark, medium_dir):
    labels_df = jobs.read_corpus_table(spark, medium_dir, "labels")
    quality_df = jobs.quality_verdicts(spark, medium_dir).filter("NOT base_failed")
    by_label = quality_df.join(labels_df, "doc_id").groupBy("quality")
    pass_rates = dict(collect_rows(by_label.agg(avg(col("kept").cast("int")))))
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.05
