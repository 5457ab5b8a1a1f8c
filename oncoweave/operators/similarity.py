"""Set similarity join: find all pairs of similar sets that belong to different owners.

Uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008), implemented as joins so that no set is ever collected into one row. There are no
false negatives. With items ordered by ascending frequency, two similar sets must share a prefix
item, so frequent items outside the prefix never generate candidates. Where even the prefix items
are frequent, two similar sets must share two of them, and that item pair becomes the join key.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoweave.operators.joins import join_on
from oncoweave.operators.sequences import Ordering
from oncoweave.workspace import materialize

# Items in more than COMMON_ITEM sets are frequent. Sets larger than LARGE_SET have too many item
# pairs to enumerate.
COMMON_ITEM, LARGE_SET = 16, 128

# An owner's identical sets are deduplicated on these keys, so they are compared only once.
_SET_KEYS = ("owner", "digest", "size")
_SET_KEYS_A = tuple(f"{name}_a" for name in _SET_KEYS)
_SET_KEYS_B = tuple(f"{name}_b" for name in _SET_KEYS)


def find_similar_sets(
    items: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with different owners and Jaccard similarity >= ``min_similarity``.

    ``items`` has the non-null columns ``owner``, ``set_id`` (unique within an owner) and ``item``,
    a 64-bit hash. Duplicate rows are allowed. The result has ``owner_a`` < ``owner_b``,
    ``set_id_a``, ``set_id_b``, the number of ``shared`` items and the ``similarity``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    items = materialize(items.select("owner", "set_id", "item").distinct())
    sets = materialize(
        items.groupBy("owner", "set_id")
        .agg(F.expr("bit_xor(xxhash64(item)) AS digest"), F.expr("count(1) AS size"))
        .filter(F.col("size") >= min_size)
    )
    distinct_sets = sets.groupBy(*_SET_KEYS).agg(F.min("set_id").alias("set_id"))
    ranked = _rank_shared_items(
        join_on(items, distinct_sets, ["owner", "set_id"]).drop("set_id")
    )

    members = ranked.select(*_SET_KEYS, "item")
    candidates = _candidates(_build_join_keys(ranked, threshold), threshold)
    candidate_items = join_on(
        candidates, members.toDF(*_SET_KEYS_A, "item"), _SET_KEYS_A
    )
    matches = (
        join_on(
            candidate_items, members.toDF(*_SET_KEYS_B, "item"), [*_SET_KEYS_B, "item"]
        )
        .groupBy(*_SET_KEYS_A, *_SET_KEYS_B)
        .agg(F.count("*").alias("shared"))
        .filter(_meets_threshold_sql("shared", "size_a + size_b", threshold))
    )

    set_ids = sets.select(*_SET_KEYS, "set_id")
    pairs = join_on(matches, set_ids.toDF(*_SET_KEYS_A, "set_id_a"), _SET_KEYS_A)
    return join_on(
        pairs, set_ids.toDF(*_SET_KEYS_B, "set_id_b"), _SET_KEYS_B
    ).selectExpr(
        "owner_a",
        "set_id_a",
        "owner_b",
        "set_id_b",
        "shared",
        "shared / (size_a + size_b - shared) AS similarity",
    )


def _meets_threshold_sql(overlap: str, size_sum: str, threshold: Fraction) -> str:
    """Build an integer-only SQL predicate testing whether ``overlap`` meets the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"({overlap}) * {numerator + denominator} >= ({size_sum}) * {numerator}"


def _rank_shared_items(items: DataFrame) -> DataFrame:
    """Keep the items shared by multiple owners, and rank them by frequency within each set.

    ``remaining`` counts the set's items from the current one through the most frequent.
    ``by_main_owner`` flags the rows of the owner with the most sets containing the item.
    """
    item_stats = (
        items.groupBy("item", "owner")
        .count()
        .groupBy("item")
        .agg(
            F.count("*").alias("owners"),
            F.sum("count").alias("frequency"),
            F.max(F.struct("count", "owner"))["owner"].alias("main_owner"),
        )
        .filter("owners > 1")
    )
    shared = join_on(items, item_stats, ["item"]).selectExpr(
        *_SET_KEYS,
        "item",
        "owner = main_owner AS by_main_owner",
        "struct(-frequency AS rarity, item) AS place",
    )
    by_frequency_desc = Ordering(
        _SET_KEYS, "place", F.expr("struct(place.rarity, shiftright(item, 54))")
    )
    return materialize(
        by_frequency_desc.apply(
            shared, lambda df, ordering: ordering.running_count(df, "remaining")
        )
    )


def _build_join_keys(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the candidate join keys: single rare items, and hashed pairs of frequent items.

    A pair represents the two rarest items that two sets share, so its ``remaining`` counts its
    first item plus all items from its second onward. Frequent items are kept as single keys for
    sets small enough to match on one item, and for sets that may be similar to a large set.
    """
    is_frequent = -F.col("place.rarity") > COMMON_ITEM
    size = F.col("size")
    needs_single_keys = (size <= int(1 / threshold)) | (
        size > int(threshold * LARGE_SET)
    )
    single_items = ranked.filter(~is_frequent | needs_single_keys)
    prefix_items = ranked.filter(is_frequent & (size <= LARGE_SET)).filter(
        _meets_threshold_sql("remaining + 1", "size + remaining + 1", threshold)
    )
    second_items = prefix_items.selectExpr(
        *_SET_KEYS, "item AS second", "remaining AS from_second"
    )
    pairs = join_on(prefix_items, second_items, _SET_KEYS).filter(
        "from_second < remaining"
    )
    pairs = pairs.withColumns(
        {"item": F.xxhash64("item", "second"), "remaining": F.col("from_second") + 1}
    )
    return single_items.unionByName(pairs.select(*ranked.columns))


def _candidates(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct sets that pass the positional filter at their rarest shared item."""
    # Prefix bounds assume the best case: the larger set matches a subset of itself, and the smaller
    # set matches one of equal size.
    larger = ranked.filter(
        _meets_threshold_sql("remaining", "size + remaining", threshold)
    ).selectExpr(
        "item",
        # Avoid joining the main owner's sets to each other, however many there are.
        "explode(IF(by_main_owner, array(false), array(false, true))) AS by_main_owner",
        "struct(owner, digest, size, remaining) AS x",
    )
    smaller = ranked.filter(
        _meets_threshold_sql("remaining", "2 * size", threshold)
    ).selectExpr("item", "by_main_owner", "struct(owner, digest, size, remaining) AS y")
    return (
        join_on(larger, smaller, ["item", "by_main_owner"])
        .filter("x.owner <> y.owner AND (x.size, x.owner) > (y.size, y.owner)")
        .filter(
            _meets_threshold_sql(
                "least(x.remaining, y.remaining)", "x.size + y.size", threshold
            )
        )
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .selectExpr(
            *(f"{side}.{name} AS {name}_{side}" for side in "ab" for name in _SET_KEYS)
        )
        .distinct()
    )
