"""Coarse text features for balancing a data mix, implemented as built-in column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    lit,
    regexp_count,
    struct,
    when,
)

DEFAULT_TOPIC = "general"

# Lowercase key phrases for each topic.
TOPIC_PHRASES = {
    "legal": ("copyright", "license", "rights reserved", "terms of"),
    "software": ("password", "api_key", "function", "import "),
    "commerce": ("price", "subscribe", "discount", "shipping"),
}


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def classify_topic(
    text: Column, phrases_by_topic: Mapping[str, Sequence[str]] = TOPIC_PHRASES
) -> Column:
    """Return the topic with the most matching phrases, or `general` if none match. Ties go to the first topic listed.

    A phrase matches either as listed or with its first letter capitalized.
    """

    def score_phrase(phrase: str) -> Column:
        return when(
            text.contains(phrase) | text.contains(phrase.capitalize()), 1
        ).otherwise(0)

    topic_scores = [
        struct(
            sum(map(score_phrase, phrases), lit(0)),
            lit(-index),
            lit(topic).alias("topic"),
        )
        for index, (topic, phrases) in enumerate(
            {DEFAULT_TOPIC: (), **phrases_by_topic}.items()
        )
    ]
    return array_max(array(*topic_scores))["topic"]
