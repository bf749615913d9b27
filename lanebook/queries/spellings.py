"""Queries that detect spelling variants of makes and models and generate edit rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanebook.functions.spelling import ngram_key, token_key
from lanebook.learning.merges import propose_merges
from lanebook.operators import spellings
from lanebook.operators.ordering import largest_first, number_rows
from lanebook.operators.shares import count_by
from lanebook.plans.clean import with_source_headers
from lanebook.queries.inputs import CATALOGUE_RECIPE, STANDARD_RECIPE
from lanebook.recipes.documents import extract_edit_rules, read_recipe_files
from lanebook.recipes.drafting import write_draft
from lanebook.recipes.loading import load_recipe
from lanebook.recipes.pooling import resolve_pooled_edits
from lanebook.recipes.tracing import rule_usage
from lanebook.runtime.scratch import scratch_path
from lanebook.schema import COLUMN_TO_HEADER
from lanebook.sources.dataset import read_optional_table, read_records, read_table

_MAKE = COLUMN_TO_HEADER["make"]
_MODEL = COLUMN_TO_HEADER["model"]


def cluster_by_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spellings that differ in case, accents, punctuation or word order.

    Makes and models are clustered separately. The proposal is the cluster's most frequent spelling.
    """
    return spellings.cluster_spellings(
        _read_spelling_counts(spark, data_dir, "make", "model"), token_key
    )


def cluster_by_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spellings that differ in spacing or hyphens and propose a canonical spelling.

    Spellings match if their letters and digits form the same set of bigrams, which finds
    variants that token-based clustering misses.
    """
    return spellings.cluster_spellings(
        _read_spelling_counts(spark, data_dir, "make", "model"), ngram_key
    )


def spelling_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a canonical spelling to each connected component of token and bigram clusters.

    Transitive matching links variants that differ in both word order and spacing.
    """
    families = spellings.cluster_families(
        _read_spelling_counts(spark, data_dir, "make", "model")
    )
    return families.withColumnsRenamed(
        {"proposal": "canonical", "n_spellings": "family_size"}
    )


def near_spelling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of model names with at least five characters and an edit distance of 1.

    Clustering keys do not catch typos. The less frequent spelling is the candidate for an edit.
    """
    return spellings.find_one_edit_pairs(
        _read_spelling_counts(spark, data_dir, "model"), 5
    ).drop("column_name")


def draft_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save make and model clusters as a draft recipe, reload it and count its changes.

    The draft merges makes by tokens, then by bigrams, then models by tokens. It replaces a
    manual clustering session and should be reviewed before use.
    """
    records = with_source_headers(read_records(spark, data_dir))
    draft_path = scratch_path(spark, "draft")
    write_draft(
        records,
        [(_MAKE, token_key), (_MAKE, ngram_key), (_MODEL, token_key)],
        draft_path,
    )
    recipe = load_recipe(read_recipe_files(spark, draft_path))
    usage = rule_usage(count_by(records, _MAKE, _MODEL), recipe, weight=col("n"))
    return usage.withColumnRenamed("n_hits", "n_changed")


def resolve_edit_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve edit chains across all recipes to their final targets, flagging cycles.

    Recipes written at different times can map a to b and b to c, or back to a. Each spelling
    includes its record count to show the impact of the chain.
    """
    records = with_source_headers(read_records(spark, data_dir))
    return resolve_pooled_edits(
        read_table(spark, data_dir, "recipes"), records, [_MAKE, _MODEL]
    )


def learn_spelling_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate spelling merges by similarity to previously accepted merges.

    Each row proposes replacing a spelling with a more frequent one, and has both record counts and
    the estimated probability that the merge is correct. The model is trained on accepted recipes
    and, if present in the data directory, the review log of accepted and rejected pairs.
    """
    records = with_source_headers(read_records(spark, data_dir))
    recipes = read_table(spark, data_dir, "recipes")
    accepted_recipes = recipes.filter(
        col("recipe_name").isin(STANDARD_RECIPE, CATALOGUE_RECIPE)
    )
    reviews = read_optional_table(spark, data_dir, "spelling_reviews")
    proposals = propose_merges(
        records, [_MAKE, _MODEL], extract_edit_rules(accepted_recipes), reviews
    ).toDF("header_name", "from_value", "to_value", "n_from", "n_to", "score")
    order_by = largest_first("score", "header_name", "from_value", "to_value")
    return number_rows(proposals, "rank_no", order_by)


def _read_spelling_counts(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return spellings.count_spellings(read_records(spark, data_dir), names)
