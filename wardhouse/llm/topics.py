"""A document's size and broad topic, from built-in functions alone."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.spans import let

DEFAULT_TOPIC = "general"
# Words that point to each topic.
TOPIC_WORDS = {
    "legal": "copyright court law liability license licensed rights warranty",
    "software": "api compiler database function password server software token",
    "science": "experiment hypothesis molecule physics protein research species theorem",
    "health": "clinical diagnosis disease doctor medicine patient symptoms therapy",
    "commerce": "checkout customer discount invoice market price sale shipping",
}


def with_token_count_and_topic(
    docs: DataFrame, topic_words: Mapping[str, str] = TOPIC_WORDS
) -> DataFrame:
    """Add or replace ``tokens`` and ``topic``.

    ``tokens`` counts the runs of letters and digits in ``text``, plus one for its end. ``topic`` is
    the one with most distinct words in the text, the first listed of equal ones, and ``general`` if
    none has any, as for a null or empty text.
    """
    vocabularies = [F.lit(words.split()) for words in topic_words.values()]

    def strongest(hits: Column) -> Column:
        votes = F.array(
            *(F.size(F.array_intersect(words, hits)) for words in vocabularies)
        )
        place = F.array_position(votes, F.array_max(votes)).cast("int")
        winner = F.element_at(F.lit(list(topic_words)), place)
        return F.when(F.size(hits) > 0, winner).otherwise(DEFAULT_TOPIC)

    text = F.lower(F.coalesce("text", F.lit("")))
    split = docs.withColumn(
        "tokens", F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    topic = let(F.array_intersect("tokens", F.concat(*vocabularies)), strongest)
    return split.withColumns(
        {"tokens": F.size("tokens").cast("long") + 1, "topic": topic}
    )
