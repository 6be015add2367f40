"""Exact similarity joins that never compare all pairs.

Each side emits signatures that two similar values are certain to share, so the search is an equi-join.
The joins ask for a sort-merge: a side that looks small before its signatures are exploded must not
be broadcast on the strength of that estimate.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.functions.text import ColumnOrName, jaccard
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

# A key is divided into at most this many places where an edit may be.
_POSITIONS_PER_KEY = 64

# Set sizes within this factor of each other are treated as one size class.
_SIZE_CLASS_RATIO = 1.1


def one_edit_apart(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Whether inserting, deleting or replacing exactly one character turns one text into the other."""
    return levenshtein(left, right, 1) == 1


def one_edit_pairs(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """All distinct pairs of keys that are `one_edit_apart`.

    Keys with a common signature differ in a single character, so a signature has at most one key per
    letter of the alphabet. Only in very long keys does a place span several characters, which keeps
    their cost linear in their length.
    """
    ours = _with_edit_signatures(left.select(left_key).distinct(), left_key)
    theirs = _with_edit_signatures(right.select(right_key).distinct(), right_key)
    candidates = ours.join(theirs.hint("merge"), "signature")
    return (
        candidates.where(one_edit_apart(left_key, right_key))
        .select(left_key, right_key)
        .distinct()
    )


def similar_sets(
    left: DataFrame, right: DataFrame, left_set: str, right_set: str, threshold: float
) -> DataFrame:
    """All distinct pairs of sets whose Jaccard `similarity` reaches a threshold. None is missed.

    The sets are sorted arrays of distinct strings. This is prefix filtering with longer prefixes: if
    two sets must share `overlap` tokens, and tokens are ordered rarest first, then their k rarest
    shared tokens lie among the first `size - overlap + k` of each. Every choice of k tokens from that
    prefix is a signature. Several tokens together stay selective where the vocabulary is small.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    bound = Fraction(str(threshold)).limit_denominator(1_000_000)
    sides = left.select(
        col(left_set).alias("tokens"), lit(True).alias("is_left")
    ).unionByName(
        right.select(col(right_set).alias("tokens"), lit(False).alias("is_left"))
    )
    ordered = _sort_tokens_by_frequency(sides.where(F.size("tokens") > 0).distinct())

    def side(is_left: bool, name: str) -> tuple[DataFrame, DataFrame]:
        sets = ordered.where(col("is_left") == is_left).withColumnRenamed(
            "set_id", f"{name}_id"
        )
        signatures = _with_signatures(sets, bound, is_left).select(
            f"{name}_id", "signature"
        )
        return sets.select(f"{name}_id", sort_array("tokens").alias(name)), signatures

    (left_sets, left_signatures), (right_sets, right_signatures) = side(
        True, left_set
    ), side(False, right_set)
    candidates = (
        left_signatures.join(right_signatures.hint("merge"), "signature")
        .drop("signature")
        .distinct()
    )
    pairs = candidates.join(left_sets, f"{left_set}_id").join(
        right_sets, f"{right_set}_id"
    )
    scored = pairs.select(
        left_set, right_set, jaccard(left_set, right_set).alias("similarity")
    )
    return scored.where(col("similarity") >= float(bound))


def _with_edit_signatures(keys: DataFrame, key: str) -> DataFrame:
    """Repeat each key for every place where it may differ from a key of its own length, or one more or less.

    A `signature` hashes the length of the longer key, and the text before and after that place.
    """
    longer, start = col("longer"), col("start")
    width = ceil(longer / _POSITIONS_PER_KEY).cast("int")
    places = keys.withColumn(
        "longer", explode(array(greatest(length(key), lit(1)), length(key) + 1))
    )
    places = places.withColumn("start", explode(sequence(lit(0), longer - 1, width)))
    signature = xxhash64(
        longer, start, F.left(key, start), F.right(key, longer - start - width)
    )
    return places.select(key, signature.alias("signature"))


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Number the sets, and order the tokens of each by how many sets have them."""
    numbered = materialize(
        sets.withColumn("set_id", monotonically_increasing_id()), "sets"
    )
    tokens = numbered.select("set_id", "is_left", explode("tokens").alias("token"))
    counted = lookup_join(tokens, tokens.groupBy("token").count(), "token", "inner")
    in_order = sort_array(collect_list(struct("count", "token")))["token"]
    return materialize(
        counted.groupBy("set_id", "is_left").agg(in_order.alias("tokens")),
        "ordered-sets",
    )


def _size_class(size: Column) -> Column:
    return floor(log(_SIZE_CLASS_RATIO, size))


def _with_signatures(sets: DataFrame, bound: Fraction, is_left: bool) -> DataFrame:
    """Repeat each set for every `signature`, made per size class of its possible partners."""
    top, bottom = bound.numerator, bound.denominator
    size = F.size("tokens").cast("long")
    partner = col("partner_size")
    smallest = ceil(size * top / bottom)
    largest = floor(size * bottom / top)
    least_of_each_class = F.filter(
        sequence(smallest, largest),
        lambda n: (n == smallest) | (_size_class(n) != _size_class(n - 1)),
    )
    classes = [
        _size_class(n) for n in ((size, partner) if is_left else (partner, size))
    ]

    # Both sets must pick equally many tokens, so that number follows from the size classes alone. It
    # falls as the sets get more leeway, which keeps the choices per class few or linear in the size.
    low, high = (
        floor(F.pow(lit(_SIZE_CLASS_RATIO), n))
        for n in (least(*classes), greatest(*classes))
    )
    sure_overlap = ceil((low + high) * top / (top + bottom))
    leeway = high - sure_overlap
    picks = least(sure_overlap, when(leeway <= 3, 4).when(leeway <= 12, 2).otherwise(1))
    spare = size - ceil((size + partner) * top / (top + bottom))

    def pick_one_more(choices: Column, number: Column) -> Column:
        def extensions(choice: Column) -> Column:
            return transform(
                sequence(choice["at"] + 1, (spare + number).cast("int")),
                lambda at: _token_combination(
                    at, xxhash64(choice["hash"], element_at("tokens", at))
                ),
            )

        return flatten(transform(choices, extensions))

    nothing_picked = array(_token_combination(lit(0), xxhash64(*classes)))
    choices = aggregate(sequence(lit(1), picks), nothing_picked, pick_one_more)
    per_class = sets.withColumn("partner_size", explode(least_of_each_class))
    return per_class.withColumn("signature", explode(choices["hash"]))


def _token_combination(last_position: Column, digest: Column) -> Column:
    return struct(last_position.alias("at"), digest.alias("hash"))
