"""Supervised record linkage between vendor products (offers) and scraped listings (pages).

Training labels come from vendor rows whose external id matches a listing. The id itself is never a
feature, and each product is scored out of fold, so accuracy on the known links estimates how well
malformed ids are recovered without label leakage.

Candidate pairs far outnumber records, so pairs are not shuffled. Offers likely to share candidate pages are
batched together, each page's content is sent once to every batch that needs it, and pairs are built within the batch.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    first,
    floor,
    inline,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    log2,
    monotonically_increasing_id,
    nullif,
    pmod,
    rank,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.hashing import fingerprint, hash_or_null
from tillroll.functions.text import as_text, fold_or_null, jaccard, words
from tillroll.operators.classifier import train_classifier, with_probability
from tillroll.operators.joins import (
    anti_join,
    semi_join,
    lookup_join,
    repartition_by_keys,
)
from tillroll.operators.ordering import ORDINAL, number_rows
from tillroll.plans.catalog.evidence import (
    normalize_barcode,
    normalize_product_code,
    typo_signatures,
    minhash_signatures,
)
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize

_CODE_FIELDS = ("sku", "barcode")
_FIELDS = (*_CODE_FIELDS, "name", "brand", "description")
_FEATURES = (*_FIELDS, "rarity", "is_best", "is_ambiguous")
_TEXT_FIELDS = ("name", "description")
_DESCRIPTION_KEY = ["block", "wording"]

# A batch holds at most 2**10 offers. The task count is sized so each task sorts about this many pairs in memory.
_BATCH_BITS = 10
_PAIRS_PER_TASK = 2**18


def learned_feed_linkage(
    scrape: DataFrame, vendor: DataFrame, *, folds: int = 2, min_score: float = 0.2
) -> DataFrame:
    """Return each vendor product's known listing (by id), predicted listing (by content) and prediction `score`.

    A product whose best candidate scores below `min_score` gets no prediction. The default is low
    enough to allow a prediction among a few indistinguishable listings.
    """
    if folds < 2:
        raise ValueError(
            "At least two folds are needed to keep a product's label out of its model"
        )
    listings = scrape.where(col("product_id").isNotNull())
    labels, pages, offers = run_concurrently(
        scrape.sparkSession,
        lambda: materialize(_known_links(listings, vendor), "known-links"),
        lambda: _page_profiles(listings),
        lambda: _offer_profiles(vendor),
    )
    frequent_keys = _high_frequency_keys(_blocking_keys(pages), pages.count())
    labelled = lookup_join(
        offers, labels.withColumnRenamed("vendor_product_id", "owner"), "owner", "inner"
    )
    offers = _renumber_by_block(labelled, _assign_blocks(offers, frequent_keys))
    features = materialize(
        _build_pair_features(
            _generate_candidates(offers, pages, frequent_keys, min_score), offers, pages
        ),
        "comparisons",
    )
    pairs = features.withColumn("fold", pmod(xxhash64("vendor_product_id"), lit(folds)))

    def score_fold(fold: int) -> DataFrame:
        model = train_classifier(
            pairs.where(col("fold") != fold), "is_link", _FEATURES, weights=2**12
        )
        return with_probability(
            model, pairs.where(col("fold") == fold), _FEATURES, "score"
        )

    scored_folds = run_concurrently(
        scrape.sparkSession, *(partial(score_fold, fold) for fold in range(folds))
    )
    best_matches = (
        reduce(DataFrame.union, scored_folds)
        .where(col("score") >= min_score)
        .groupBy("vendor_product_id")
        .agg(
            F.min(struct(-col("score"), "page"))["page"].alias("profile"),
            F.max("score").alias("score"),
        )
    )
    predicted = lookup_join(
        best_matches,
        pages.select("profile", col("owner").alias("predicted_product_id")),
        "profile",
        "inner",
    )
    return labels.join(predicted, "vendor_product_id", "left").select(
        *labels.columns, "predicted_product_id", "score"
    )


def _known_links(scrape: DataFrame, vendor: DataFrame) -> DataFrame:
    listings = scrape.select(
        as_text("product_id").alias("external_product_id"), "product_id"
    ).distinct()
    joined = lookup_join(
        vendor.select("vendor_product_id", "external_product_id"),
        listings,
        "external_product_id",
    )
    return joined.groupBy("vendor_product_id").agg(
        F.min("product_id").alias("known_product_id")
    )


def _select_comparison_fields(
    feed: DataFrame, id_col: str, brand_col: str, name_col: str, barcode_col: str
) -> DataFrame:
    """Select and normalize the fields used to compare records.

    Tokens are stored as space-separated strings, which produce far less shuffle data than arrays.
    """
    name_tokens = array_except(words(name_col), words(brand_col))
    return feed.select(
        col(id_col).alias("owner"),
        normalize_product_code("store_sku").alias("sku"),
        normalize_barcode(barcode_col).alias("barcode"),
        nullif(array_join(name_tokens, " "), lit("")).alias("name"),
        fold_or_null(brand_col).alias("brand"),
        array_join(words("description"), " ").alias("description"),
    )


def _split_words(text_col: str) -> Column:
    return array_remove(split(text_col, " "), "")


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumns({name: _split_words(name) for name in _TEXT_FIELDS})


def _page_profiles(listings: DataFrame) -> DataFrame:
    """Deduplicate listings on all comparison fields and assign each distinct record a `profile` id.

    Profiles are numbered in content hash order, so tie-breaking is independent of the listing ids.
    """
    grouped = _select_comparison_fields(
        listings, "product_id", "brand", "product_name", "gtin"
    ).groupBy(*_FIELDS)
    distinct = grouped.agg(
        F.min("owner").alias("owner"),
        (F.min("owner") != F.max("owner")).alias("has_twin"),
    )
    digest = unhex(
        fingerprint(
            *(_split_words(name) if name in _TEXT_FIELDS else name for name in _FIELDS)
        )
    )
    numbered = number_rows(
        distinct.withColumn("digest", digest), ["digest"], distinct.columns
    )
    return numbered.withColumnRenamed(ORDINAL, "profile")


def _offer_profiles(vendor: DataFrame) -> DataFrame:
    """Deduplicate each vendor product's rows on the comparison fields and assign each a `profile` id."""
    distinct = _select_comparison_fields(
        vendor, "vendor_product_id", "brand_name", "title", "upc"
    ).distinct()
    return materialize(
        distinct.withColumn("profile", monotonically_increasing_id()), "offers"
    )


def _renumber_by_block(offers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Renumber offers so that those with the same largest block are batched together."""
    largest_blocks = blocks.groupBy("profile").agg(
        F.max(struct("crowd", "block"))["block"].alias("block")
    )
    joined = offers.join(largest_blocks, "profile", "left")
    output_cols = offers.drop("profile").columns
    return number_rows(joined, ["block", "profile"], output_cols).withColumnRenamed(
        ORDINAL, "profile"
    )


def _blocking_keys(profiles: DataFrame) -> DataFrame:
    """Return one row per `profile` and blocking `key`.

    `by_value` is true for exact SKU, barcode and name keys, and false for fuzzy signatures.
    """

    def explode_keys(keys: Column, is_exact: bool) -> DataFrame:
        key = explode(array_distinct(keys)).alias("key")
        return _with_words(profiles).select(
            "profile", key, lit(is_exact).alias("by_value")
        )

    return explode_keys(_exact_match_keys(), True).union(
        explode_keys(_fuzzy_match_keys(), False)
    )


def _sub_blocking_keys(blocked_profiles: DataFrame) -> DataFrame:
    """Return one row per `profile`, `block` and sub-blocking `key`.

    Keys are derived from exact values, fuzzy signatures, description MinHash bands and individual tokens.
    """
    tokens = concat("description", coalesce("name", array()), array("brand"))
    minhashes = minhash_signatures("description", bands=24, band_size=4)
    sub_keys = concat(
        _exact_match_keys(),
        _fuzzy_match_keys(),
        minhashes,
        transform(tokens, lambda token: xxhash64(token)),
    )
    key = explode(
        array_distinct(transform(sub_keys, lambda sub_key: xxhash64("block", sub_key)))
    ).alias("key")
    rows = _with_words(repartition_by_keys(blocked_profiles, "profile"))
    return rows.select("profile", key, lit(False).alias("by_value"), "block", "crowd")


def _high_frequency_keys(keys: DataFrame, page_count: int) -> DataFrame:
    """Return each `key` that is too frequent to be selective, with its page count as `crowd`.

    Identifying one of n pages takes log n bits of information, and a key shared by h pages provides log(n / h).
    An exact SKU, barcode or name key is selective if it provides half of the required bits. Signatures and
    sub-blocking keys must provide three quarters, because each record has many of them.
    """
    key_counts = keys.groupBy("key", "by_value").agg(count("*").alias("crowd"))
    min_info_ratio = when(col("by_value"), 0.5).otherwise(0.75)
    return materialize(
        key_counts.where(col("crowd") > page_count ** (1 - min_info_ratio)).drop(
            "by_value"
        ),
        "crowded-keys",
    )


def _assign_blocks(profiles: DataFrame, frequent_keys: DataFrame) -> DataFrame:
    """Assign each `profile` to one `block` for each of its high-frequency keys."""
    return lookup_join(
        _blocking_keys(profiles).drop("by_value"), frequent_keys, "key", "inner"
    ).withColumnRenamed("key", "block")


def _generate_candidates(
    offers: DataFrame, pages: DataFrame, frequent_keys: DataFrame, min_score: float
) -> DataFrame:
    """Return lists of candidate `pages` for each `offer`, with the matching key's page count as `holders`.

    Records sharing a high-frequency key, such as a SKU used on every product, form a `block`, which their other
    attributes split into sub-blocks. Candidates come from joining on selective blocking and sub-blocking keys.
    An offer with no exact match is also paired with the smallest sub-block of each of its blocks, regardless of
    size, and with the block's pages that have the most similar description, however low the similarity.
    An offer's lists may overlap.
    """

    def attach_blocks(profiles: DataFrame) -> DataFrame:
        blocks = _assign_blocks(profiles, frequent_keys)
        return materialize(
            profiles.select("profile", *_FIELDS).join(blocks, "profile"), "blocks"
        )

    def flag_frequent(keys: DataFrame, frequent_key_counts: DataFrame) -> DataFrame:
        return lookup_join(
            keys.select("key", col("profile").alias("page")), frequent_key_counts, "key"
        )

    offer_blocks, page_blocks = run_concurrently(
        pages.sparkSession,
        partial(attach_blocks, offers),
        partial(attach_blocks, pages),
    )
    sub_blocks = materialize(
        _sub_blocking_keys(page_blocks).drop("block", "crowd"), "page-parts"
    )
    page_keys = flag_frequent(_blocking_keys(pages), frequent_keys).union(
        flag_frequent(sub_blocks, _high_frequency_keys(sub_blocks, pages.count()))
    )
    # Collect pages only for selective keys, which bounds each list by the square root of the page count.
    page_list = sort_array(collect_list(when(isnull("crowd"), col("page")))).alias(
        "pages"
    )
    inverted_index = page_keys.groupBy("key").agg(
        count("*").alias("holders"), page_list
    )

    is_selective = size("pages") > 0
    # A key shared by a whole block cannot distinguish its pages, so use it only if a random pick can reach `min_score`.
    is_viable = (col("holders") < col("crowd")) | (col("holders") * min_score <= 1)
    offer_keys = _blocking_keys(offers).unionByName(
        _sub_blocking_keys(offer_blocks), allowMissingColumns=True
    )
    key_matches = (
        lookup_join(
            offer_keys.withColumnRenamed("profile", "offer"),
            inverted_index.hint("merge"),
            "key",
            "inner",
        )
        .where(is_selective | (isnotnull("block") & is_viable))
        .select(
            _batch_id(),
            "offer",
            "block",
            "by_value",
            "holders",
            "pages",
            when(~is_selective, col("key")).alias("key"),
        )
    )
    key_matches = materialize(
        key_matches.repartition("batch").distinct().drop("batch"), "answers"
    )
    selective_matches = key_matches.where(is_selective).drop("block", "key")

    matched_offers = materialize(
        _exactly_matched_offers(selective_matches.where("by_value"), offers, pages),
        "settled-offers",
    )
    # If the smallest sub-block is selective, its pages are already candidates and its `key` is null here.
    smallest_sub_blocks = (
        key_matches.where(isnotnull("block"))
        .groupBy("offer", "block")
        .agg(F.min(struct("holders", "key")).alias("part"))
        .select("offer", "part.*")
        .dropna()
    )
    sub_block_matches = anti_join(smallest_sub_blocks, matched_offers, "offer").join(
        sub_blocks.hint("merge"), "key"
    )

    page_texts = _with_words(page_blocks.where("description != ''"))
    page_texts = page_texts.select(
        "block",
        "crowd",
        _description_hash(),
        "description",
        col("profile").alias("page"),
    )
    # Skip blocks whose pages all share one description, unless a random pick can reach `min_score`.
    descriptions = page_texts.groupBy(*_DESCRIPTION_KEY, "crowd", "description").agg(
        count("*").alias("holders")
    )
    descriptions = materialize(
        descriptions.where(is_viable).drop("crowd"), "block-descriptions"
    )
    eligible_offers = semi_join(
        offer_blocks.where("description != ''"), descriptions, "block"
    )
    unmatched_offers = _with_words(
        anti_join(
            eligible_offers.withColumnRenamed("profile", "offer"),
            matched_offers,
            "offer",
        )
    )
    nearest = _nearest_descriptions(
        unmatched_offers, page_texts, descriptions, selective_matches
    ).join(page_texts, _DESCRIPTION_KEY)

    fallback = nearest.select("offer", "holders", "page").union(
        sub_block_matches.select("offer", "holders", "profile")
    )
    fallback = materialize(fallback, "further-nominations").select(
        "offer", "holders", array("page")
    )
    return selective_matches.select("offer", "holders", "pages").union(fallback)


def _exactly_matched_offers(
    candidates: DataFrame, offers: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return each `offer` with a candidate page that matches all of its non-empty code, name and description fields."""
    fields = (*_CODE_FIELDS, *_TEXT_FIELDS)
    digests = [hash_or_null(nullif(col(name), lit(""))).alias(name) for name in fields]
    conditions = (
        isnull(f"ours.{name}") | (col(f"ours.{name}") == col(f"theirs.{name}"))
        for name in fields
    )
    pairs = _attach_pair_contents(
        candidates,
        offers.select("profile", *digests),
        pages.select("profile", *digests),
    )
    return pairs.where(reduce(and_, conditions)).select("offer")


def _nearest_descriptions(
    offers: DataFrame,
    pages: DataFrame,
    descriptions: DataFrame,
    existing_candidates: DataFrame,
) -> DataFrame:
    """Find the descriptions with the highest Jaccard similarity for each `offer` and `block`.

    Each result includes the description's hash (`wording`) and page count (`holders`).

    Uses exact prefix filtering, with the best similarity among the offer's `existing_candidates` in the block as
    the threshold. To reach it, a description must contain at least that fraction of the offer's tokens, and
    therefore one of the rarest. Tokens common to the whole block need no join: among descriptions that share
    only those tokens with the offer, the shortest is the most similar.
    """
    offer_tokens = materialize(
        offers.select("offer", "block", col("description").alias("ours")),
        "doubtful-offers",
    )
    page_tokens = pages.select("block", "page", col("description").alias("theirs"))
    descriptions = descriptions.withColumnRenamed("description", "theirs")
    postings = descriptions.select(*_DESCRIPTION_KEY, explode("theirs").alias("word"))
    shortest = F.min(struct(size("theirs"), "wording"))["wording"].alias("wording")
    block_stats = descriptions.groupBy("block").agg(count("*").alias("texts"), shortest)

    group_keys = ["offer", "block"]
    similarity = jaccard("ours", "theirs")
    thresholds = (
        offer_tokens.join(existing_candidates, "offer")
        .withColumn("page", explode("pages"))
        .join(page_tokens, ["block", "page"])
    )
    thresholds = thresholds.groupBy(*group_keys).agg(F.max(similarity).alias("reached"))
    offer_tokens = lookup_join(offer_tokens, block_stats, "block", "inner")
    token_counts = postings.groupBy("block", "word").count()
    offer_token_counts = lookup_join(
        offer_tokens.select(*group_keys, "texts", explode("ours").alias("word")),
        token_counts,
        ["block", "word"],
    )
    rarest_first = sort_array(
        collect_list(struct(zeroifnull("count").alias("count"), "word"))
    )
    max_missing_tokens = size("words") - ceil(
        size("words") * zeroifnull("reached") - 1e-9
    ).cast("int")
    prefixes = (
        offer_token_counts.groupBy(*group_keys, "texts")
        .agg(rarest_first.alias("words"))
        .join(thresholds, group_keys, "left")
        .select(
            *group_keys, "texts", inline(F.slice("words", 1, max_missing_tokens + 1))
        )
        .where(col("count").between(1, col("texts") - 1))
    )
    candidates = prefixes.join(postings.hint("merge"), ["block", "word"]).select(
        *group_keys, "wording"
    )
    return (
        candidates.union(offer_tokens.select(*group_keys, "wording"))
        .distinct()
        .join(offer_tokens.drop("wording"), group_keys)
        .join(descriptions, _DESCRIPTION_KEY)
        .select(*group_keys, "wording", "holders", similarity.alias("similarity"))
        .withColumn(
            "place",
            rank().over(Window.partitionBy(*group_keys).orderBy(desc("similarity"))),
        )
        .where((col("place") == 1) & (col("similarity") > 0))
    )


def _description_hash() -> Column:
    return xxhash64("description").alias("wording")


def _hash_key(kind: str, value: Column) -> Column:
    return when(value.isNotNull(), xxhash64(lit(kind), value))


def _exact_match_keys() -> Column:
    return array_compact(
        array(*(_hash_key(name, col(name)) for name in (*_CODE_FIELDS, "name")))
    )


def _fuzzy_match_keys() -> Column:
    """Return keys that match records with codes one typo apart, names one token apart, or identical descriptions."""
    name_variants = transform(
        array_append("name", ""), lambda token: array_remove("name", token)
    )
    token_lists = array_append(coalesce(name_variants, array()), col("description"))
    text_keys = transform(
        F.filter(token_lists, lambda tokens: size(tokens) > 0),
        lambda tokens: _hash_key("words", tokens),
    )
    return concat(
        text_keys,
        *(typo_signatures(col(name), lit(f"near {name}")) for name in _CODE_FIELDS),
    )


def _batch_id() -> Column:
    return shiftright("offer", _BATCH_BITS).alias("batch")


def _attach_pair_contents(
    candidates: DataFrame, offers: DataFrame, pages: DataFrame
) -> DataFrame:
    """Explode candidate lists into (`offer`, `page`) pairs, with offer fields in `ours` and page fields in `theirs`.

    The result is partitioned by `batch`. Lists and record fields are unioned, then the fields are propagated
    with window functions, because a join would shuffle the pairs.
    """

    def pack_fields(profiles: DataFrame, id_col: str, struct_col: str) -> DataFrame:
        return profiles.select(
            col("profile").alias(id_col),
            struct(*profiles.drop("profile").columns).alias(struct_col),
        )

    def forward_fill(struct_col: str, id_col: str) -> Column:
        non_null_first = Window.partitionBy(id_col, "batch").orderBy(isnull(struct_col))
        return first(struct_col).over(
            non_null_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    candidate_lists = candidates.select(_batch_id(), "offer", "holders", "pages")
    batch_pages = candidate_lists.select(
        "batch", explode("pages").alias("page")
    ).distinct()
    page_contents = batch_pages.join(pack_fields(pages, "page", "theirs"), "page")
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            candidate_lists,
            pack_fields(offers, "offer", "ours").withColumn("batch", _batch_id()),
            page_contents.select("batch", array("page").alias("pages"), "theirs"),
        ],
    )
    pair_count = candidate_lists.agg(F.sum(size("pages"))).first()[0] or 0
    num_partitions = max(
        int(candidate_lists.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        pair_count // _PAIRS_PER_TASK,
    )
    return (
        unioned.repartition(num_partitions, "batch")
        .withColumn("ours", forward_fill("ours", "offer"))
        .select(
            "batch",
            "offer",
            explode("pages").alias("page"),
            "holders",
            "ours",
            "theirs",
        )
        .withColumn("theirs", forward_fill("theirs", "page"))
        .where(isnotnull("offer"))
    )


def _build_pair_features(
    candidates: DataFrame, offers: DataFrame, pages: DataFrame
) -> DataFrame:
    """Compute the label and model features for each candidate pair. `rarity` uses the pair's rarest matching key."""
    # Edit distance is 0 to 2, -1 if greater than 2, and null if the field is missing on either side.
    edit_distances = {
        name: levenshtein(f"ours.{name}", f"theirs.{name}", 2)
        for name in (*_CODE_FIELDS, "brand")
    }
    jaccard_scores = {
        name: jaccard(_split_words(f"ours.{name}"), _split_words(f"theirs.{name}"))
        for name in _TEXT_FIELDS
    }
    pair_metadata = {
        "vendor_product_id": col("ours.owner"),
        "product_id": col("theirs.owner"),
        "is_link": col("theirs.owner") == col("ours.known_product_id"),
        "has_twin": col("theirs.has_twin"),
    }
    similarities = [
        *(when(col(name) >= 0, 1 - col(name) / 4) for name in _CODE_FIELDS),
        *map(col, jaccard_scores),
    ]
    comparisons = (
        _attach_pair_contents(candidates, offers, pages)
        .withColumns(pair_metadata | edit_distances | jaccard_scores)
        .groupBy(
            "batch", "offer", "page", *pair_metadata, *edit_distances, *jaccard_scores
        )
        .agg(F.min("holders").alias("holders"))
        .withColumn("agreement", sum(map(zeroifnull, similarities)))
    )

    offer_window = Window.partitionBy("offer", "batch")
    tie_window = Window.partitionBy("offer", "batch", "agreement")
    is_tied = F.min("product_id").over(tie_window) != F.max("product_id").over(
        tie_window
    )
    return comparisons.select(
        "vendor_product_id",
        "page",
        "is_link",
        *(as_text(name).alias(name) for name in edit_distances),
        as_text(floor(col("name") * 4)).alias("name"),
        "description",
        as_text(floor(log2("holders"))).alias("rarity"),
        (col("agreement") == F.max("agreement").over(offer_window)).alias("is_best"),
        (col("has_twin") | is_tied).alias("is_ambiguous"),
    )
