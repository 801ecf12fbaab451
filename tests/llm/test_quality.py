import random

from pyspark.sql.functions import assert_true, col

from adstrata.llm import quality, tables
from adstrata.llm.quality import QualityRule, RuleEstimate
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.building import (
    make_documents_df,
    generate_words,
    text,
    make_edge_case_documents_df,
)

LOW_QUALITY_TEXTS = {
    "too_short": text(1, 19),
    "repetitive": f"{text(2, 40)} {text(3, 9)} x {text(3, 9)}",
    "duplicate_lines": "\n".join([text(4), *["Home"] * 4]),
    "symbols": " | ".join(generate_words(5, 40)),
    "digits": " ".join(str(10_000 + n) for n in range(40)),
    "shouting": text(6).upper(),
    None: text(7, 20),
}


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    docs_df = make_documents_df(spark, LOW_QUALITY_TEXTS.values())
    for rules in (quality.RULES, quality.RULES[::-1]):
        assert_rows_equal(
            docs_df.select("doc_id", quality.first_rejection(rules)),
            enumerate(LOW_QUALITY_TEXTS),
        )


def test_overlapping_repeated_ngrams_count_each_word_once(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices(["a", "b"], k=length % 60)) for length in range(300)]
    repeat_count_col = quality.METRICS["n_repeat_words"](col("text"))
    expected = [
        (row[0], row[5])
        for row in brute_force.compute_quality_metrics(enumerate(texts))
    ]
    assert_rows_equal(
        make_documents_df(spark, texts).select("doc_id", repeat_count_col), expected
    )


def test_rule_evaluation_short_circuits_after_first_rejection(spark):
    raising_rule = QualityRule(
        "trap", ("n_words",), lambda n: assert_true(n >= 20).isNotNull()
    )
    docs_df = make_documents_df(spark, ["short", text(1)]).repartition(2)
    result_df = docs_df.select(
        "doc_id", quality.first_rejection([quality.TOO_SHORT, raising_rule])
    )
    assert_rows_equal(result_df, [(0, "too_short"), (1, None)])


def test_ranks_rules_by_rejection_rate_per_unit_cost():
    expensive, cheap, unselective, unselective_expensive = quality.RULES[:4]
    estimates = [
        RuleEstimate(unselective_expensive, 0.0, 9.0),
        RuleEstimate(unselective, 0.0, 1.0),
        RuleEstimate(expensive, 0.5, 10.0),
        RuleEstimate(cheap, 0.1, 1.0),
    ]
    assert quality.rank_rules(estimates) == [
        cheap,
        expensive,
        unselective,
        unselective_expensive,
    ]


def test_selectivity_is_estimated_from_a_sample(spark):
    docs_df = make_documents_df(
        spark, ["short", text(1, 25), text(2, 25), text(3, 25)] * 500
    )
    too_short, repetitive = quality.estimate_rules(
        docs_df, quality.RULES[:2], sample_rows=400
    )
    assert 0.15 < too_short.rejected < 0.35 and repetitive.rejected == 0
    assert too_short.seconds > 0 and repetitive.seconds > 0


def test_quality_results_match_labels(spark, larger_dir, capsys):
    evaluated_df = quality.evaluate_quality(
        tables.documents(spark, larger_dir), report=["n_words"]
    )
    labelled_df = evaluated_df.join(
        spark.read.parquet(f"{larger_dir}/labels.parquet"), "doc_id"
    )
    rows = labelled_df.filter("n_words >= 20").select("kept", "quality").collect()
    assert sum(is_kept == bool(label) for is_kept, label in rows) >= 0.99 * len(rows)
    evaluated_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_drop_low_quality_preserves_passing_rows_and_all_columns(spark):
    docs_df = make_edge_case_documents_df(spark, text(1))
    assert_rows_equal(
        quality.drop_low_quality(docs_df), docs_df.filter("text is not null")
    )
    assert quality.evaluate_quality(make_documents_df(spark, [])).collect() == []
