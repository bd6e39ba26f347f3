"""Find strings at edit distance 1 without an all-pairs comparison."""

from pyspark.sql import DataFrame

from ringside.functions.sql import quote
from ringside.operators.columns import derive


def one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return all pairs ``a < b`` of strings that differ by one insertion or substitution.

    Each string is split into a prefix and suffix at every position, both with and without deleting
    the character there. Two distinct strings are one edit apart if and only if they share a split
    that deletes a character from at least one of them, so the join yields only true matches.
    Strings that share a split differ by one character, so group size is bounded by the alphabet.
    The join uses only hashes, and matches are then verified against the strings.
    """
    texts = df.selectExpr(f"{quote(column)} AS text").filter("text IS NOT NULL")
    texts = derive(texts, id="xxhash64(text)")
    repartitioned = texts.repartition(df.sparkSession.sparkContext.defaultParallelism)
    positions = derive(repartitioned, place="explode(sequence(0, length(text)))")
    splits = derive(
        positions, dropped="explode(IF(place < length(text), array(0, 1), array(0)))"
    )
    splits = derive(
        splits, cut="xxhash64(left(text, place), substr(text, place + dropped + 1))"
    )

    # Spark's size estimate ignores the explodes, so force a merge join to prevent a broadcast.
    deletions = (
        splits.filter("dropped = 1").selectExpr("cut", "id AS other_id").hint("merge")
    )
    pairs = (
        deletions.join(splits, "cut").filter("id != other_id").select("id", "other_id")
    )
    pairs = pairs.join(texts, "id").join(texts.toDF("other", "other_id"), "other_id")
    pairs = pairs.filter("levenshtein(text, other, 1) = 1")
    return pairs.selectExpr(
        "least(text, other) AS a", "greatest(text, other) AS b"
    ).distinct()
