"""Naive Bayes classification of rows by their tokens.

The model is a table of counts per token and label, and rows are scored with joins, so neither the
vocabulary nor the label set has to fit on one machine. Each row gets the highest-scoring of all
labels: each token's most frequent label is a seed candidate, and any other label is pruned only if
its upper bound is below the best seed score.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordlens.operators.joins import join_lookup, join_by_key, salted_enrich
from recordlens.operators.summaries import top_label
from recordlens.sources.scratch import checkpoint, checkpoint_all

# Dirichlet smoothing: pseudo-tokens added to each label, drawn from the overall distribution.
_SMOOTHING = 100
# Added to every row, so that the token counts also contain the label counts.
_BIAS_TOKEN = ""


def predict_labels(training_df: DataFrame, df: DataFrame, label_col: str) -> DataFrame:
    """Add a ``predicted`` label based on ``tokens``, or null if there is no training data.

    ``training_df`` must have ``tokens``, the label column and ``weight``. Tokens are binary
    features, so repeats are ignored. Ties go to the smallest label.
    """
    tokens = F.sort_array(F.array_union("tokens", F.array(F.lit(_BIAS_TOKEN))))
    keyed = df.withColumn("_wording", F.unhex(F.sha2(F.to_json(tokens), 256)))
    training_tokens = training_df.select(
        F.explode(tokens).alias("token"), F.col(label_col).alias("label"), "weight"
    )
    counts, token_sets = checkpoint_all(
        training_tokens.groupBy("token", "label").agg(F.sum("weight").alias("n")),
        keyed.select("_wording", tokens.alias("tokens")).distinct(),
    )
    predictions = checkpoint(_select_best_labels(token_sets, counts))
    return salted_enrich(keyed, predictions, "_wording").drop("_wording")


def _select_best_labels(token_sets: DataFrame, counts: DataFrame) -> DataFrame:
    label_stats = counts.groupBy("label").agg(
        F.max("n").alias("rows"), F.sum("n").alias("length")
    )
    total_tokens, min_label_tokens = (
        n or 1 for n in label_stats.agg(F.sum("length"), F.min("length")).first()
    )

    def log_smoothed_count(n: Column) -> Column:
        return _fixed_point_log(n + _SMOOTHING * F.col("uses") / total_tokens)

    log_prior = _fixed_point_log(F.col("rows"))
    log_norm = _fixed_point_log(F.col("length") + _SMOOTHING)
    # A token's score: an upper bound for labels never seen with it, and exact for the other labels.
    absent_bound = log_smoothed_count(F.lit(0)) - _fixed_point_log(
        F.lit(min_label_tokens + _SMOOTHING)
    )
    present_score = (
        log_smoothed_count(F.col("n"))
        - log_norm
        + F.when(F.col("token") == _BIAS_TOKEN, log_prior).otherwise(0)
    )
    token_totals = counts.groupBy("token").agg(F.sum("n").alias("uses"))
    token_stats = (
        join_by_key(join_by_key(counts, token_totals, "token"), label_stats, "label")
        .groupBy("token", "uses")
        .agg(
            top_label("label", "n").alias("nominee"),
            F.count("*").alias("labels"),
            F.greatest(F.max(present_score), absent_bound).alias("at_best"),
        )
        .withColumn("loss", F.col("at_best") - absent_bound)
    )
    tokens = token_sets.select("_wording", F.explode("tokens").alias("token"))
    known_tokens = checkpoint(join_by_key(tokens, token_stats, "token"))

    def score_candidates(pairs: DataFrame) -> DataFrame:
        set_tokens = known_tokens.select("_wording", "token", "uses")
        candidate_tokens = join_by_key(
            pairs.select("_wording", "label").distinct(), set_tokens, "_wording"
        )
        totals = (
            join_lookup(candidate_tokens, counts, ["token", "label"])
            .groupBy("_wording", "label")
            .agg(
                F.sum(log_smoothed_count(F.zeroifnull("n"))).alias("evidence"),
                F.count("*").alias("tokens"),
            )
        )
        score = log_prior + F.col("evidence") - F.col("tokens") * log_norm
        return join_by_key(totals, label_stats, "label").withColumn("score", score)

    seed_scores = score_candidates(known_tokens.withColumnRenamed("nominee", "label"))
    candidates = join_by_key(
        _select_pruning_tokens(known_tokens, seed_scores), counts, "token"
    )
    return (
        score_candidates(candidates)
        .groupBy("_wording")
        .agg(top_label("label", "score").alias("predicted"))
    )


def _select_pruning_tokens(
    known_tokens: DataFrame, seed_scores: DataFrame
) -> DataFrame:
    """Select, per token set, the tokens a label needs at least one of to reach the best seed score.

    Tokens are ordered by ascending label count. A token's ``ceiling`` is an upper bound on the
    score of any label that lacks all preceding tokens.
    """
    lower_bounds = seed_scores.groupBy("_wording").agg(F.max("score").alias("floor"))
    set_window = Window.partitionBy("_wording")
    preceding_window = set_window.orderBy("labels", "token").rowsBetween(
        Window.unboundedPreceding, -1
    )
    upper_bound = F.sum("at_best").over(set_window) - F.zeroifnull(
        F.sum("loss").over(preceding_window)
    )
    bounded = known_tokens.select("_wording", "token", upper_bound.alias("ceiling"))
    return (
        bounded.join(lower_bounds, "_wording")
        .filter("ceiling >= floor")
        .select("_wording", "token")
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log in integer millionths, so that sums are order-independent."""
    return F.round(F.log(value) * 1e6).cast("long")
