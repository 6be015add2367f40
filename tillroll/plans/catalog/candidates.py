"""Generate, rank and deduplicate catalog candidates.

A candidate pairs a valid scraped *page* with a valid vendor *offer* of the same brand and listing.
Candidates are deduplicated within each brand on four keys: UPC, model, store SKU and GTIN. They are ranked by
highest completeness, then longest description, then lowest vendor product id. All remaining
columns break ties, so the result never depends on row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    length,
    lit,
    lower,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from tillroll.functions.text import (
    as_text,
    completeness_score,
    is_filled,
    normalize_digits,
)
from tillroll.operators.dedupe import dedupe_multi_key, rank_per_key
from tillroll.operators.history import earliest_per_key
from tillroll.operators.joins import (
    drop_existing,
    flag_collisions,
    lookup_join,
    repartition_by_keys,
)
from tillroll.operators.ordering import ORDINAL, number_rows, distinct_with_ordinal
from tillroll.operators.pairing import pair_greedily
from tillroll.plans.catalog.feeds import usable_pages, validate_vendor_products
from tillroll.plans.catalog.identifiers import manufacturer_keys
from tillroll.plans.catalog.upload import UPLOAD_ORDER, IdMode, to_upload_format
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize

_LISTING_KEY = ("brand_key", "listing_id")
_PAGE_KEYS = ("model_key", "sku_key", "gtin_key")
_DEDUPE_KEYS = ("upc_key", *_PAGE_KEYS)
_PAGE_TEXT_COLUMNS = (
    "brand",
    "model",
    "product_name",
    "product_url",
    "description",
    "store_sku",
    "gtin",
)
_OFFER_TEXT_COLUMNS = {
    "brand_name": "brand_name",
    "title": "title",
    "store_sku": "vendor_store_sku",
    "upc": "upc",
    "description": "vendor_description",
    "product_url": "vendor_product_url",
    "image_urls": "image_urls",
}
_CONTENT_COLUMNS = (
    "vendor_product_id",
    "product_id",
    *_PAGE_TEXT_COLUMNS,
    *_OFFER_TEXT_COLUMNS.values(),
)
_SUMMARY_COLUMNS = ("brand_key", "product_id", "vendor_product_id", "model", "upc")
# Narrow sort key for ranking candidates. The remaining content columns are only tiebreakers.
_RANK_ORDER = ("missing", "brevity", *_CONTENT_COLUMNS[:4])


def build_catalog(
    scrape_df: DataFrame,
    status_df: DataFrame,
    vendor_df: DataFrame,
    catalog_df: DataFrame,
    *,
    brand: str | None = None,
    id_mode: IdMode = "stable",
    sort: bool = True,
) -> DataFrame:
    """Build the upload rows for one brand (case-insensitive) or all brands, sorted by brand and model by default.

    A candidate must rank first on all four keys. Those whose UPC is anywhere in the catalog are
    then dropped without promoting a runner-up, and those whose model matches an existing manufacturer
    identifier are flagged for review.
    """
    scored_df = _with_quality_score(
        _pruned_candidates(
            _prepare_pages(scrape_df, status_df, brand),
            _prepare_offers(vendor_df, brand),
        )
    )
    candidates_df = materialize(
        distinct_with_ordinal(scored_df, _RANK_ORDER, _CONTENT_COLUMNS), "contenders"
    )
    # Deduplicate on the key columns alone, so the wide text columns are shuffled only when joined back.
    deduped_df = dedupe_multi_key(
        candidates_df.select(ORDINAL, "brand_key", *_DEDUPE_KEYS),
        _DEDUPE_KEYS,
        ["brand_key"],
    )
    new_df = drop_existing(deduped_df, catalog_df, "upc_key", normalize_digits("upc"))
    flagged_df = flag_collisions(
        new_df, catalog_df, "model_key", manufacturer_keys(), "model_in_catalog"
    )
    selected_df = candidates_df.join(
        flagged_df.select(ORDINAL, "model_in_catalog"), ORDINAL
    )
    upload_df = to_upload_format(selected_df, _CONTENT_COLUMNS, id_mode)
    return upload_df.orderBy(*UPLOAD_ORDER) if sort else upload_df


def catalog_candidate_outcomes(
    scrape_df: DataFrame,
    status_df: DataFrame,
    vendor_df: DataFrame,
    catalog_df: DataFrame,
    *,
    brand: str | None = None,
) -> DataFrame:
    """Return every candidate with its rank for each key and its outcome in `build_catalog`."""
    output_cols = [*_SUMMARY_COLUMNS, "quality_score"]
    scored_df = _with_quality_score(
        _all_candidates(
            _prepare_pages(scrape_df, status_df, brand).distinct(),
            _prepare_offers(vendor_df, brand).distinct(),
        )
    )
    ranked_df = rank_per_key(
        number_rows(
            scored_df,
            ["brand_key", *_RANK_ORDER],
            [*output_cols, *_DEDUPE_KEYS],
            _CONTENT_COLUMNS,
        ),
        _DEDUPE_KEYS,
        ["brand_key"],
    )
    flagged_df = flag_collisions(
        ranked_df, catalog_df, "upc_key", [normalize_digits("upc")], "upc_in_catalog"
    )
    flagged_df = flag_collisions(
        flagged_df, catalog_df, "model_key", manufacturer_keys(), "model_in_catalog"
    )
    rank_aliases = {f"{key}_rank": key.replace("_key", "_rank") for key in _DEDUPE_KEYS}
    outcome = (
        when(greatest(*rank_aliases.values()) > 1, "duplicate")
        .when(col("upc_in_catalog"), "upc_in_catalog")
        .when(col("model_in_catalog"), "flagged")
        .otherwise("new")
    )
    return flagged_df.withColumnsRenamed(rank_aliases).select(
        *output_cols, *rank_aliases.values(), outcome.alias("outcome")
    )


def dedupe_with_promotion(
    scrape_df: DataFrame,
    status_df: DataFrame,
    vendor_df: DataFrame,
    *,
    brand: str | None = None,
) -> DataFrame:
    """Deduplicate greedily, dropping a candidate only if it shares a key with a higher-ranked selected candidate.

    `promoted` marks the candidates that `build_catalog` would drop as duplicates. A candidate's rank decomposes
    into page and offer components, so matching never needs the cross product of a listing's pages and offers.
    """

    def dedupe_and_number(
        df: DataFrame, id_col: str, output_cols: Sequence[str], text_cols: Sequence[str]
    ) -> DataFrame:
        return number_rows(
            df.distinct(), [id_col], [*_LISTING_KEY, id_col, *output_cols], text_cols
        )

    pages_df = _prepare_pages(scrape_df, status_df, brand)
    offers_df = _prepare_offers(vendor_df, brand)
    pages_df, offers_df = run_concurrently(
        scrape_df.sparkSession,
        partial(
            dedupe_and_number,
            pages_df,
            "product_id",
            ["model", "brevity", *_PAGE_KEYS],
            _PAGE_TEXT_COLUMNS,
        ),
        partial(
            dedupe_and_number,
            offers_df,
            "vendor_product_id",
            ["upc", "gaps", "upc_key"],
            list(_OFFER_TEXT_COLUMNS.values()),
        ),
    )
    pages_df = pages_df.withColumn("left", col(ORDINAL))
    offers_df = offers_df.withColumn("right", -1 - col(ORDINAL))
    zero = lit(0)
    missing_description = (col("brevity") == 0).cast("int")
    members_df = _to_pairing_members(
        pages_df,
        "left",
        _PAGE_KEYS,
        [missing_description, "brevity", zero, ORDINAL, zero],
    ).union(
        _to_pairing_members(
            offers_df,
            "right",
            ["upc_key"],
            ["gaps", zero, "vendor_product_id", zero, ORDINAL],
        )
    )
    selected_df = (
        pair_greedily(members_df)
        .join(pages_df, "left")
        .join(offers_df.drop(*_LISTING_KEY), "right")
    )
    keyless_df = _all_candidates(
        pages_df.where(_is_keyless(_PAGE_KEYS)),
        offers_df.where(_is_keyless(["upc_key"])).drop(ORDINAL),
    )
    return selected_df.select(*_SUMMARY_COLUMNS, "promoted").union(
        keyless_df.select(*_SUMMARY_COLUMNS, lit(False))
    )


def _prepare_pages(
    scrape_df: DataFrame, status_df: DataFrame, brand: str | None
) -> DataFrame:
    return usable_pages(_filter_by_brand(scrape_df, "brand", brand), status_df).select(
        "brand_key",
        as_text("product_id").alias("listing_id"),
        "product_id",
        *(as_text(name).alias(name) for name in _PAGE_TEXT_COLUMNS),
        *_PAGE_KEYS,
        (-coalesce(length("description"), lit(0))).alias("brevity"),
    )


def _prepare_offers(vendor_df: DataFrame, brand: str | None) -> DataFrame:
    valid_df = validate_vendor_products(
        _filter_by_brand(vendor_df, "brand_name", brand)
    ).where(col("reject_reason").isNull())
    return valid_df.select(
        "brand_key",
        as_text("external_product_id").alias("listing_id"),
        "vendor_product_id",
        *(as_text(source).alias(name) for source, name in _OFFER_TEXT_COLUMNS.items()),
        "upc_key",
        (3 - completeness_score("image_urls", "product_url", "title")).alias("gaps"),
    )


def _filter_by_brand(
    feed_df: DataFrame, brand_col: str, brand: str | None
) -> DataFrame:
    keyed_df = feed_df.withColumn("brand_key", lower(as_text(brand_col)))
    return (
        keyed_df
        if brand is None
        else keyed_df.where(col("brand_key") == lower(lit(brand)))
    )


def _is_keyless(keys: Sequence[str]) -> Column:
    return completeness_score(*keys) == 0


def _all_candidates(pages_df: DataFrame, offers_df: DataFrame) -> DataFrame:
    """Return every page-offer pair within each listing. Both inputs must already be distinct.

    A hot listing has a small join input but a huge output, which AQE does not detect as skew. Its pages are
    therefore salted into buckets based on its offer count, and its offers are replicated to every bucket.
    """
    bucket_counts_df = offers_df.groupBy(*_LISTING_KEY).agg(
        ceil(sqrt(count("*")) / 4).alias("parts")
    )
    salted_df = lookup_join(
        pages_df, bucket_counts_df, _LISTING_KEY, "inner"
    ).withColumn("part", pmod(xxhash64(*pages_df.columns), "parts"))
    replicated_df = lookup_join(
        offers_df,
        salted_df.select(*_LISTING_KEY, "part").distinct(),
        _LISTING_KEY,
        "inner",
    )
    join_keys = [*_LISTING_KEY, "part"]
    return (
        repartition_by_keys(salted_df, join_keys)
        .join(repartition_by_keys(replicated_df, join_keys).hint("merge"), join_keys)
        .drop("part", "parts")
    )


def _pruned_candidates(pages_df: DataFrame, offers_df: DataFrame) -> DataFrame:
    """Return only the candidates that can rank first on a key or be kept. The result may contain duplicates.

    A page ranks highest with its listing's best offer, and an offer with the best page, so p pages and
    o offers need p + o pairs instead of p * o. Any other pair is outranked on each of its keys by one of
    those, and so matters only if it has no keys.
    """

    def union_with_roles(*dfs: DataFrame) -> DataFrame:
        return reduce(
            DataFrame.union,
            (df.withColumn("role", lit(role)) for role, df in enumerate(dfs)),
        )

    best_pages_df = earliest_per_key(pages_df, _LISTING_KEY, ["brevity"])
    best_offers_df = earliest_per_key(offers_df, _LISTING_KEY, ["gaps"])
    left_df = union_with_roles(
        pages_df, best_pages_df, pages_df.where(_is_keyless(_PAGE_KEYS)).distinct()
    )
    right_df = union_with_roles(
        best_offers_df, offers_df, offers_df.where(_is_keyless(["upc_key"])).distinct()
    )
    return left_df.join(right_df, [*_LISTING_KEY, "role"]).drop("role")


def _with_quality_score(candidates_df: DataFrame) -> DataFrame:
    score = completeness_score(
        "description", "image_urls", "vendor_product_url", "title"
    )
    return candidates_df.withColumns({"quality_score": score, "missing": 4 - score})


def _to_pairing_members(
    df: DataFrame, member_col: str, keys: Sequence[str], cost: Sequence[Column | str]
) -> DataFrame:
    """Convert pages or offers to the input schema of `pair_greedily`."""
    namespaced_keys = (
        when(
            is_filled(key),
            concat_ws(":", lit(_DEDUPE_KEYS.index(key)), key, "brand_key"),
        )
        for key in keys
    )
    return df.select(
        col(member_col).alias("member"),
        col("brand_key").alias("family"),
        col("listing_id").alias("group"),
        lit(member_col == "left").alias("is_left"),
        array_compact(array(*namespaced_keys)).alias("keys"),
        array(*cost).alias("cost"),
    )
