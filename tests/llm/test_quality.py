import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import rows, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
    words_of,
)
from vitalshift.llm.decision_list import Condition, DecisionList
from vitalshift.llm.quality import evaluate_quality, filter_by_quality, learn_rules

STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_quality_statistics_match_reference_counts(spark):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c",
        "a b c",
        "x\nx\n \n \nx \nx\r\nX",
        "#*$%&|<>!",
        random_text(3, 49),
        random_text(3, 50),
    ]
    texts += [
        half_repeated,
        half_repeated.replace(random_text(2, 50), random_text(2, 49)),
        random_text(4, 150_000, "ab"),
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(documents(spark, texts)), DecisionList(())
    )
    expected = [
        (doc_id, *plain_counts(text), not plain_counts(text)[-1])
        for doc_id, text in enumerate(texts)
    ]
    assert to_sorted_tuples(quality_df, "doc_id", *STAT_COLUMNS, "kept") == expected
    assert [row[-1] for row in expected[-5:-1]] == [False, True, True, False]
    assert (
        "Exchange" not in get_physical_plan(quality_df)
        and get_physical_plan(quality_df).count("statistics(") == 1
    )


def test_fit_recovers_true_rules_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    train, test = (dict(zip("abcd", rng.random((4, 3000)))) for _ in range(2))

    def compute_true_labels(features):
        return (features["a"] > 0.9) | ((features["b"] > 0.6) & (features["c"] <= 0.3))

    model = DecisionList.fit(
        train, compute_true_labels(train) ^ (rng.random(3000) < 0.03)
    )
    test_df = spark.createDataFrame(
        np.column_stack([*test.values(), compute_true_labels(test)]).tolist(),
        [*test, "bad"],
    )
    is_rejected = model.first_match({name: col(name) for name in test}).isNotNull()
    assert test_df.filter(is_rejected != (col("bad") == 1)).count() < 45
    assert sorted(sorted({c.feature for c in rule}) for rule in model.rules[:2]) == [
        ["a"],
        ["b", "c"],
    ]


def reference_rules(examples: list[dict]) -> list[tuple[Condition, ...]]:
    """Learn rules by sequential covering, evaluating every threshold on every example."""

    def filter_covered(rule, subset):
        return [
            example
            for example in subset
            if all(condition.holds(example) for condition in rule)
        ]

    def count_bad(subset):
        return sum(example["bad"] for example in subset)

    def iter_best_splits(subset):
        for name, above in ((name, above) for name in "abc" for above in (True, False)):
            values = [example[name] for example in subset]
            splits = []
            for low, high in pairwise(sorted(set(values))):
                covered = filter_covered(
                    [condition := Condition(name, above, (low + high) / 2)], subset
                )
                gain = count_bad(covered) * math.log2(
                    max(count_bad(covered), 1)
                    / len(covered)
                    / (count_bad(subset) / len(subset))
                )
                splits.append((gain, (high - low) / np.std(values), condition))
            yield max(splits, key=lambda split: split[0])

    def learn_rule(grow_set, prune_set):
        def score_rule(conditions):
            return np.sum(
                [
                    example["bad"] - 0.8
                    for example in filter_covered(conditions, prune_set)
                ]
            )

        rule = ()
        while (
            0 < count_bad(grow_set) < len(grow_set)
            and (best := max(iter_best_splits(grow_set), key=lambda split: split[:2]))[
                0
            ]
            > 0
        ):
            rule, grow_set = (*rule, best[2]), filter_covered(best[2:], grow_set)
        while len(rule) > 1:
            pruned_rule = max(
                (rule[:i] + rule[i + 1 :] for i in reversed(range(len(rule)))),
                key=score_rule,
            )
            if score_rule(pruned_rule) < score_rule(rule):
                break
            rule = pruned_rule
        return rule

    rules, remaining = [], sorted(examples, key=lambda example: example["bad"])
    while 0 < count_bad(remaining) < len(remaining):
        candidates = (
            learn_rule(
                [e for i, e in enumerate(remaining) if i % 3 != fold],
                remaining[fold::3],
            )
            for fold in range(3)
        )
        valid_rules = [
            r
            for r in candidates
            if r
            and count_bad(filter_covered(r, remaining))
            >= max(2, 0.8 * len(filter_covered(r, remaining)))
        ]
        if not valid_rules:
            break
        rules.append(valid_rules[0])
        remaining = [
            example
            for example in remaining
            if not filter_covered(valid_rules[0], [example])
        ]
    return rules


@pytest.mark.parametrize("seed", range(4))
def test_fit_matches_reference_implementation(seed):
    rng = np.random.default_rng(seed)
    features = dict(zip("abc", rng.random((3, 120))))
    is_bad = (
        (features["a"] > 0.8) | ((features["b"] > 0.5) & (features["c"] < 0.4))
    ) ^ (rng.random(120) < 0.05)
    expected = reference_rules(
        [
            dict(zip([*features, "bad"], row))
            for row in zip(*features.values(), is_bad.tolist())
        ]
    )
    assert (
        list(DecisionList.fit(features, is_bad).rules) == expected
        and len(expected) >= 2
    )


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("x", True, 1), Condition("x", False, 2)),
            (Condition("x", True, 0),),
        )
    )
    matches_df = spark.range(4).select(
        "id", rules.first_match({"x": col("id")}).alias("rule")
    )
    assert to_sorted_tuples(matches_df, "id", "rule") == [
        (0, None),
        (1, "x > 0"),
        (2, "x > 1 AND x <= 2"),
        (3, "x > 0"),
    ]


def test_rules_learned_from_bounded_sample_filter_unlabelled_documents(spark):
    # Every third text is deliberately corrupted by uppercasing it or inserting symbols.
    corruptions = {0: str.upper, 3: lambda text: text.replace(" ", " | ")}
    texts = [
        corruptions.get(seed % 6, str)(random_text(seed, 80)) for seed in range(200)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, None, texts[1], texts[1]], [*range(201), 1, None])
    )
    labels = [(seed, int(seed % 3 > 0)) for seed in range(120)] + [
        (1, 0),
        (130, None),
        (None, 0),
        (999, 0),
    ]
    rules = learn_rules(
        docs_df,
        spark.createDataFrame(labels, "doc_id bigint, quality int"),
        max_examples=90,
    )
    filtered_df = filter_by_quality(docs_df, rules)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and get_physical_plan(filtered_df).count("statistics(") == 1
    )
    assert [doc_id for (doc_id,) in to_sorted_tuples(filtered_df, "doc_id")] == [
        None,
        1,
        *(seed for seed in range(200) if seed % 3),
    ]


def test_learns_no_rules_without_both_classes(spark):
    labels_df = spark.createDataFrame([(0, 0), (1, 0)], "doc_id bigint, quality int")
    assert (
        learn_rules(
            documents(spark, [random_text(0, 60), random_text(1, 60)]), labels_df
        ).rules
        == ()
    )
    assert (
        rows(
            evaluate_quality(
                documents(spark, []), learn_rules(documents(spark, []), labels_df)
            )
        )
        == []
    )
