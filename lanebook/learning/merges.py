"""Suggest spelling variants to merge, using a model trained on reviews and accepted recipes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    max_by,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    substr,
    when,
    zip_with,
)

from lanebook.functions.spelling import fold, ngram_key, token_key
from lanebook.learning import convergence
from lanebook.operators.joins import lookup_join
from lanebook.operators.shares import count_by, dominant_value
from lanebook.operators.spellings import find_one_edit_pairs, count_spellings
from lanebook.runtime.parallel import parallel_map
from lanebook.runtime.scratch import materialise

_SPELLING_COLUMNS = ["column_name", "spelling"]
_PAIR_COLUMNS = ["column_name", "rare", "common"]

# Candidate pairs match on any of these keys, or are one edit apart on either of the first two.
_BLOCKING_KEYS = ("compact", "token_key", "bigram_key")

_NUM_FEATURES = 2**12
# L2 regularisation strength, as the precision of a Gaussian prior on each weight.
_PRIOR_PRECISION = 1.0


def propose_merges(
    df: DataFrame, columns: Sequence[str], rules: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the unlabelled candidate pairs in ``columns``, each with a match ``score``.

    ``rules`` is the ``extract_edit_rules`` output for accepted recipes, and ``reviews`` is the log
    of manual decisions on individual pairs. Either may be empty.
    """
    pairs = materialise(generate_candidate_pairs(count_spellings(df, columns), rules))
    reviewed = materialise(get_reviewed_pairs(reviews))
    symmetric_pairs = reviewed.select(_PAIR_COLUMNS).union(
        reviewed.select("column_name", "common", "rare")
    )
    unreviewed = pairs.join(symmetric_pairs, _PAIR_COLUMNS, "anti")
    examples = reviewed.unionByName(unreviewed.select(*_PAIR_COLUMNS, "merged")).dropna(
        subset="merged"
    )
    return score_pairs(
        examples, unreviewed.filter(col("merged").isNull()).drop("merged")
    )


def get_reviewed_pairs(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``merged`` label per pair, with its two spellings sorted."""
    spelling_columns = ("spelling_a", "spelling_b")
    pair_key = ("header_name", least(*spelling_columns), greatest(*spelling_columns))
    grouped = reviews.dropna(subset="merged").groupBy(*pair_key)
    latest = max_by("merged", struct("reviewed_on", "review_id"))
    return grouped.agg(latest).toDF(*_PAIR_COLUMNS, "merged")


def generate_candidate_pairs(counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each spelling with the leaders of its own block and of blocks one edit away.

    A block's leader is its most frequent spelling. Blocking keys are built from folded spellings of
    any length, so typos are found even when case, punctuation, spacing or word order also differ.
    Members are paired only with leaders, never with each other. ``merged`` indicates whether the
    rules map both spellings to the same target. It is null unless the rules cover both: edit lists
    are never complete, so a missing rule is not a negative label.
    """
    enriched = _with_blocking_keys(counts, "spelling").join(
        _get_canonical_spellings(rules), _SPELLING_COLUMNS, "left"
    )
    # Negate the count so that the most frequent spelling sorts first.
    member = struct((-col("n")).alias("minus_n"), "spelling", "target").alias("own")
    unpivoted = enriched.select("column_name", member, "keys.*").unpivot(
        ["column_name", "own"], list(_BLOCKING_KEYS), "view", "key"
    )
    scope = concat_ws(":", "view", "column_name").alias("scope")
    keyed = materialise(
        unpivoted.filter(col("key") != "").select("column_name", "own", scope, "key")
    )

    leaders = materialise(
        keyed.groupBy("scope", "key").agg(F.min("own").alias("leader"))
    )
    fuzzy_blocks = leaders.filter(~col("scope").startswith(_BLOCKING_KEYS[-1]))
    leader_counts = fuzzy_blocks.select("scope", "key", -col("leader.minus_n")).toDF(
        *_SPELLING_COLUMNS, "n"
    )
    typos = (
        find_one_edit_pairs(leader_counts, min_length=1)
        .select(*_PAIR_COLUMNS)
        .toDF("scope", "rare", "key")
    )
    neighbours = typos.join(leaders, ["scope", "key"]).select("scope", "rare", "leader")
    joined = lookup_join(
        keyed, materialise(leaders.union(neighbours)), ["scope", "key"]
    )
    pairs = joined.filter(col("own.spelling") != col("leader.spelling"))
    return pairs.select(
        "column_name",
        col("own.spelling").alias("rare"),
        col("leader.spelling").alias("common"),
        (-col("own.minus_n")).alias("n_rare"),
        (-col("leader.minus_n")).alias("n_common"),
        (col("own.target") == col("leader.target")).alias("merged"),
    ).distinct()


def score_pairs(examples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``score``, the merge probability from a logistic regression fitted on ``examples``.

    Features are symmetric and computed from the two strings rather than their counts, so the model
    also learns from reviewed spellings that do not appear in the records.
    """
    spark = examples.sparkSession
    feature_names = list(_build_pair_features())
    labelled, candidates = parallel_map(
        spark, lambda df: materialise(_with_pair_features(df)), (examples, pairs)
    )
    # Add one featureless example per class so the fit is defined even if a class is missing.
    smoothing = spark.range(0, 2, 1, 1).select(col("id").cast("double").alias("merged"))
    training = labelled.select(col("merged").cast("double"), *feature_names)
    training = training.unionByName(smoothing, allowMissingColumns=True)

    hasher = FeatureHasher(
        inputCols=feature_names, outputCol="features", numFeatures=_NUM_FEATURES
    )
    regression = LogisticRegression(
        labelCol="merged",
        regParam=_PRIOR_PRECISION / training.count(),
        standardization=False,
        maxIter=convergence.MAX_ITERATIONS,
        tol=1e-4,
    )
    model = regression.fit(hasher.transform(training))
    convergence.warn_if_not_converged(
        "model of spelling merges", model.summary.totalIterations
    )
    scored = model.transform(hasher.transform(candidates))
    return scored.select(
        *pairs.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def _get_canonical_spellings(rules: DataFrame) -> DataFrame:
    """Map each spelling in the rules to its canonical target; targets map to themselves."""
    mappings = rules.dropna(subset=["from_value", "to_value"]).select(
        col("header_name").alias("column_name"),
        explode(array("from_value", "to_value")).alias("spelling"),
        col("to_value").alias("target"),
    )
    targets = dominant_value(
        count_by(mappings, *mappings.columns), _SPELLING_COLUMNS, "target"
    )
    return targets.select(*_SPELLING_COLUMNS, "target")


def _with_blocking_keys(
    df: DataFrame, input_col: str, output_col: str = "keys"
) -> DataFrame:
    """Add a struct column with the ``_BLOCKING_KEYS`` computed from ``input_col``."""
    folded = col(output_col)
    keys = (
        regexp_replace(folded, r"(?U)\s+", ""),
        token_key(folded),
        ngram_key(folded),
    )
    fields = (
        coalesce(key, lit("")).alias(name) for key, name in zip(keys, _BLOCKING_KEYS)
    )
    return df.withColumn(output_col, fold(col(input_col))).withColumn(
        output_col, struct(*fields)
    )


def _with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add the ``_build_pair_features`` columns, using each pair's closest normalised form."""
    keyed = _with_blocking_keys(_with_blocking_keys(pairs, "rare", "a"), "common", "b")

    def compare_on(key: str) -> Column:
        a, b = (
            struct(length(f"{s}.{key}"), col(f"{s}.{key}").alias("text")) for s in "ab"
        )
        distance = levenshtein(a["text"], b["text"], 5)
        return struct(
            when(distance >= 0, distance).otherwise(6).alias("distance"),
            least(a, b)["text"].alias("short"),
            greatest(a, b)["text"].alias("long"),
        )

    def common_prefix_length(a: Column, b: Column) -> Column:
        matches = zip_with(split(a, ""), split(b, ""), lambda x, y: x.eqNullSafe(y))
        return least(array_position(array_append(matches, False), False) - 1, length(a))

    def trim_affixes(text: Column) -> Column:
        return substr(text, col("head") + 1, length(text) - col("head") - col("tail"))

    compact = compare_on("compact")
    by_tokens = compare_on("token_key")
    closest_form = when(
        by_tokens["distance"] < compact["distance"], by_tokens
    ).otherwise(compact)
    short = col("form.short")
    long = col("form.long")
    suffix_length = common_prefix_length(reverse(short), reverse(long))
    steps = (
        {"form": closest_form},
        {"head": common_prefix_length(short, long).cast("int")},
        {"tail": least(suffix_length, length(short) - col("head")).cast("int")},
        {"removed": trim_affixes(short), "added": trim_affixes(long)},
    )
    features = (
        expr.cast("string").alias(name) for name, expr in _build_pair_features().items()
    )
    compared = reduce(lambda df, step: df.withColumns(step), steps, keyed)
    return compared.select(*pairs.columns, *features)


def _build_pair_features() -> dict[str, Column]:
    """Build categorical features for the edit (``removed`` vs. ``added``) and its position."""
    distance, short, long = (
        col(f"form.{field}") for field in ("distance", "short", "long")
    )
    removed = col("removed")
    added = col("added")
    prefix_length = col("head")

    def word_shape(text: Column) -> Column:
        vowels_masked = regexp_replace(left(text, lit(3)), "[aeiou]", "A")
        return regexp_replace(regexp_replace(vowels_masked, r"\d", "9"), "[^A9]", "b")

    def concat_sorted(first: Column, second: Column) -> Column:
        return concat_ws("/", least(first, second), greatest(first, second))

    def compare_after_replace(pattern: str, replacement: str = "") -> Column:
        a, b = (regexp_replace(text, pattern, replacement) for text in (short, long))
        return concat_ws("/", levenshtein(a, b, 2), length(a) == length(b))

    edit = when(distance <= 2, concat_sorted(word_shape(removed), word_shape(added)))
    position = (
        when(prefix_length == 0, "start")
        .when(col("tail") == 0, "end")
        .otherwise("inside")
    )
    length_diff = least(length(long) - length(short), lit(4))
    extractors = {"first": left, "last": right}
    end_chars = {
        end: [extract(text, lit(1)) for text in (short, long)]
        for end, extract in extractors.items()
    }
    return {
        "x_distance": concat_ws("/", "column_name", distance, length_diff),
        "x_edit": concat_ws("/", distance, edit, position),
        "x_length": concat_ws(
            "/", least(length(long), lit(5)), distance > 0, distance > 1
        ),
        "x_bigrams": col("a.bigram_key") == col("b.bigram_key"),
        "x_digits": compare_after_replace(r"\D"),
        "x_vowels": compare_after_replace("[^aeiou]"),
        "x_undoubled": compare_after_replace(r"(.)\1++", "$1"),
        **{
            f"x_{end}": when(
                a != b,
                concat_ws(
                    "/", concat_sorted(word_shape(a), word_shape(b)), length_diff
                ),
            )
            for end, (a, b) in end_chars.items()
        },
    }
