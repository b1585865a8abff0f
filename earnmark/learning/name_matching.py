"""Fuzzy matching of unmapped operator name variants to standard names.

Names are normalized to unaccented letters and digits. Their features are character n-grams and
*near-match keys*: hashes of the full text and of its single-character deletions, which two names
share if they are one typo apart. Training finds each feature's most frequent operator and how
reliably it predicts it. A new name is classified by a weighted vote of its features. The model has
one row per feature, so cost scales with the number of names and examples, not with their product.
"""

import re
import unicodedata

from pyspark.sql import DataFrame

from earnmark.operators.frames import (
    aggregate,
    aggregate_for_join,
    union_by_name,
    with_columns,
)
from earnmark.session import checkpoint

NGRAM_LENGTHS = (3, 5, 8, 12)

# A shared near-match key outweighs several shared n-grams.
NEAR_MATCH_WEIGHT = 200
NEAR_MATCH_CONFIDENCE = 0.9

# How steeply a feature's weight decays with the share of its occurrences under other operators.
# One brand in two countries shares most n-grams, and those must not outweigh the few that differ.
RELIABILITY_POWER = 12

# Below this confidence, a name more likely belongs to an operator that isn't mapped at all.
MIN_CONFIDENCE = 0.5

# Minimum number of variants an operator needs before one is held out for evaluation.
MIN_SPELLINGS_TO_HOLD_OUT = 3


def suggest_with_holdout(mapping_df: DataFrame, unmapped_df: DataFrame) -> DataFrame:
    """Suggest standard names for each ``operator`` in ``unmapped_df`` and for a holdout set.

    The holdout variants are excluded from training, so they can be used to evaluate the model.
    """
    valid_df = mapping_df.filter("variants IS NOT NULL AND std_operator IS NOT NULL")
    examples_df = checkpoint(
        valid_df.selectExpr("variants AS operator", "std_operator").distinct()
    )
    holdout_df = (
        aggregate(
            examples_df,
            ["std_operator"],
            operator="min(operator)",
            spellings="count(*)",
        )
        .filter(f"spellings >= {MIN_SPELLINGS_TO_HOLD_OUT}")
        .selectExpr("operator", "true AS held_out")
    )
    names_df = union_by_name(
        [holdout_df, unmapped_df.selectExpr("operator", "false AS held_out")]
    ).distinct()
    return suggest_standard_names(
        examples_df.join(holdout_df, "operator", "anti"), checkpoint(names_df)
    )


def suggest_standard_names(train_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Add ``suggestion`` and ``confidence`` columns to distinct ``operator`` names.

    ``train_df`` pairs an ``operator`` with its ``std_operator``. Confidence is the n-gram overlap
    between the name and the suggested operator's examples, normalized by the shorter side so that
    an extra word has little effect. A shared near-match key raises it.
    """
    join_keys = ["feature", "std_operator"]
    feature_stats_df = aggregate(
        _extract_features(train_df),
        join_keys,
        uses="count(*)",
        shortest="min(size)",
        worth="max(strength)",
    )
    feature_stats_df = checkpoint(feature_stats_df)
    matches_df = _extract_features(names_df.selectExpr("operator")).join(
        _fit_voting_model(feature_stats_df), "feature"
    )
    votes_df = aggregate(matches_df, ["operator", "std_operator"], votes="sum(weight)")
    predictions_df = aggregate(
        votes_df, ["operator"], std_operator=_argmax_operator_sql("votes")
    )
    overlap = "least(count_if(NOT is_near_form) / least(min(size), min(shortest)), 1D)"
    scored_df = aggregate(
        _extract_features(predictions_df).join(feature_stats_df, join_keys),
        ["operator", "std_operator AS suggestion"],
        confidence=f"greatest({overlap}, if(any(is_near_form), {NEAR_MATCH_CONFIDENCE}D, 0D))",
    )
    suggestions_df = names_df.join(
        scored_df.filter(f"confidence >= {MIN_CONFIDENCE}"), "operator", "left"
    )
    return with_columns(suggestions_df, confidence="coalesce(confidence, 0D)")


def _fit_voting_model(feature_stats_df: DataFrame) -> DataFrame:
    """Return each feature's most frequent operator and its vote weight.

    Weights are integers, so vote totals don't depend on summation order.
    """
    reliability = f"pow(max(uses) / sum(uses), {RELIABILITY_POWER})"
    return aggregate_for_join(
        feature_stats_df,
        ["feature"],
        std_operator=_argmax_operator_sql("uses"),
        weight=f"bigint(1e6 * max(worth) * {reliability})",
    )


def _argmax_operator_sql(score_col: str) -> str:
    """Build an argmax aggregate that, unlike ``max_by``, breaks ties by operator name."""
    return f"min(struct(-{score_col}, std_operator)).std_operator"


def _extract_features(df: DataFrame) -> DataFrame:
    """Return one row per distinct ``feature`` of each ``operator``; ``size`` counts its n-grams."""
    accented_chars, base_chars = _build_accent_mapping()
    unaccented = f"translate(lower(operator), '{accented_chars}', '{base_chars}')"
    normalized = rf"regexp_replace({unaccented}, r'[^\p{{L}}\p{{N}}]', '')"
    ngrams = f"""flatten(transform(array{NGRAM_LENGTHS}, n ->
        transform(sequence(1, greatest(length(text) - n + 1, 1)), i -> substring(text, i, n))))"""
    # Hash the near-match keys so that those of a long name take no more space than its n-grams.
    deletion_hashes = """if(
        length(text) >= 5,
        transform(sequence(2, length(text) - 1), i -> xxhash64(overlay(text, '', i, 1))),
        array())"""
    near_match_keys = f"array(xxhash64(text)) || {deletion_hashes}"
    tokenized_df = with_columns(
        with_columns(df, text=f"'^' || {normalized} || '$'"),
        fragments=f"array_distinct({ngrams})",
        near_forms=f"array_distinct(transform({near_match_keys}, form -> '=' || form))",
    )
    features_df = tokenized_df.selectExpr(
        *df.columns,
        "size(fragments) AS size",
        "explode(fragments || near_forms) AS feature",
    )
    flagged_df = with_columns(features_df, is_near_form="startswith(feature, '=')")
    return with_columns(
        flagged_df, strength=f"if(is_near_form, {NEAR_MATCH_WEIGHT}, len(feature))"
    )


def _build_accent_mapping() -> tuple[str, str]:
    """Return lowercase Latin letters with diacritics and their corresponding base letters."""
    mapping = {
        letter: match[1].lower()
        for letter in map(chr, range(0xC0, 0x250))
        if (match := re.match("LATIN SMALL LETTER (.) WITH ", unicodedata.name(letter)))
    }
    return "".join(mapping), "".join(mapping.values())
