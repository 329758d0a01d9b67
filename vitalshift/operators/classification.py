"""Classifiers fitted on entire DataFrames. They scan the input several times, so checkpoint it first."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from vitalshift.functions.numeric import squared_distance
from vitalshift.operators.joins import lookup_join
from vitalshift.operators.reshape import aggregate_by_key

MAX_EXAMPLES = 200_000

# MLlib requires an iteration limit. This one is so high that only the convergence tolerance stops a fit.
_UNLIMITED = 2**31 - 1


def with_standard_scores(
    df: DataFrame, feature_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add an array column with the z-scores of ``feature_cols`` over all rows. Constant features become 0."""
    stats = df.selectExpr(
        *(f"struct(avg({feature}), stddev_samp({feature}))" for feature in feature_cols)
    ).first()
    z_score_exprs = (
        f"({feature} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for feature, (mean, stddev) in zip(feature_cols, stats)
    )
    return df.selectExpr("*", f"array({', '.join(z_score_exprs)}) AS {output_col}")


def with_logistic_probability(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
    l2: float,
) -> DataFrame:
    """Fit a logistic regression for a 0/1 label on standardized features and add the positive-class probability.

    Minimizes the mean log loss plus ``l2`` times the sum of squared weights. The intercept is not regularized.
    """
    if df.selectExpr(f"min({label_col}) <=> max({label_col})").first()[0]:
        return df.selectExpr("*", f"double({label_col}) AS {output_col}")
    training_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="_features"
    ).transform(df)
    # MLlib standardizes the features internally, and its penalty is regParam / 2 times the sum of squared weights.
    params = {"regParam": 2 * l2, "tol": 1e-12, "maxIter": _UNLIMITED}
    model = LogisticRegression(
        featuresCol="_features", labelCol=label_col, **params
    ).fit(training_df)
    terms = (
        f"{weight!r}D * {feature}"
        for weight, feature in zip(model.coefficients.toArray().tolist(), feature_cols)
    )
    return df.selectExpr(
        "*",
        f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)}))) AS {output_col}",
    )


def with_held_out_class(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    group_col: str,
    output_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Add the class predicted by a leave-one-group-out nearest-centroid classifier.

    Each group's centroids are derived by subtracting its own sums and counts from the class totals,
    so a single fit covers every held-out group. Training uses at most ``max_examples`` labeled rows,
    sampled by hash, which also bounds the size of the model sent to each task.
    """
    scaled_df = with_standard_scores(df, feature_cols, "_scores")

    def vector_sum_sql(column: str) -> str:
        return f"array({', '.join(f'sum({column}[{i}])' for i in range(len(feature_cols)))}) AS total"

    training_df = (
        scaled_df.filter(f"{label_col} IS NOT NULL")
        .orderBy(xxhash64(*df.columns))
        .limit(max_examples)
    )
    group_class_stats_df = aggregate_by_key(
        training_df, [group_col, label_col], "count(*) AS n", vector_sum_sql("_scores")
    )
    class_stats_df = aggregate_by_key(
        group_class_stats_df, [label_col], "sum(n) AS n", vector_sum_sql("total")
    )
    group_stats_df = aggregate_by_key(
        group_class_stats_df,
        [group_col],
        f"map_from_entries(collect_list(struct({label_col}, struct(n, total)))) AS _own",
    )
    class_totals = class_stats_df.selectExpr(
        f"collect_list(struct({label_col} AS label, n, total))"
    ).scalar()

    out_of_group_count_sql = "(class.n - coalesce(_own[class.label].n, 0))"
    centroid_sql = f"transform(class.total, (total, i) -> (total - coalesce(_own[class.label].total[i], 0)) / {out_of_group_count_sql})"
    candidates_sql = f"""transform(filter(_classes, class -> {out_of_group_count_sql} > 0),
        class -> struct({squared_distance("_scores", centroid_sql)} AS distance, class.label AS label))"""
    joined_df = lookup_join(
        scaled_df, group_stats_df, [group_col], "left", spread_by="_scores"
    ).withColumn("_classes", class_totals)
    return joined_df.selectExpr(
        *df.columns, f"array_min({candidates_sql}).label AS {output_col}"
    )
