"""Entity resolution for scrape, vendor and catalog records, tolerant of missing and mistyped identifiers.

A single shared identifier is weak evidence: a mistyped or reused code transitively links unrelated products.
Records are therefore first clustered on two strong signals:

- two identifiers of different types, where the shop's listing id counts as one;
- an identifier, and names that differ in at most one word.

Each identifier is evaluated only against the records that share it, so unrelated records have no effect. An
identifier whose records vary too much for one product, such as a family's model or a placeholder SKU, counts only
alongside a reliable one. Models, SKUs and names do not link records whose barcodes differ by more than typos.

Groups with the same name are then fuzzy matched if an identifier differs by one substitution, deletion or
transposition, or if their descriptions have nearly the same words. Size and colour variants look very similar, so
a match is rejected if two identifier types conflict, or if more than one group with at least as many identifier
types matches. Typo matches rank highest, then description matches, then a shared code alone.

A group with no name or no identifiers cannot satisfy these rules. It is merged into a product on a
single identifier or on its name, provided that the match is unambiguous.

Each rule is expressed as a blocking key that both sides generate. Fuzzy match keys are sub-blocked by identifier,
so records that share a hot key are compared only with compatible records.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    arrays_overlap,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    rank,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.functions.hashing import fingerprint, hash_or_null
from tillroll.functions.text import as_text, jaccard, words
from tillroll.operators.components import cluster_by_shared_keys, connected_components
from tillroll.operators.history import latest_per_key
from tillroll.operators.joins import anti_join, semi_join, lookup_join
from tillroll.plans.catalog.evidence import (
    normalize_barcode,
    normalize_product_code,
    typo_signatures,
    minhash_signatures,
)
from tillroll.plans.catalog.identifiers import MANUFACTURER_IDENTIFIERS
from tillroll.sources.scratch import materialize

_LISTING_SOURCE = "listing"
_IDENTIFIERS = ("barcode", "model", "sku")
# Maximum number of distinct spellings expected for one product's name or identifier.
_MAX_EXPECTED_VARIANTS = 8
# Rows that share a code are processed in one task. Codes with more rows are salted into chunks of about this size.
_ROWS_PER_CHUNK = 2**10
# Target number of rows per task, so that each task can sort its keys in memory.
_ROWS_PER_TASK = 2**16

# Minimum Jaccard similarity for descriptions to match. MinHash banding finds 99% of such pairs.
_WORD_SIMILARITY_THRESHOLD = 0.7
_BANDS, _BAND_SIZE = 11, 3


def resolve_products(
    scrape: DataFrame, vendor: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per `source` and `source_id` with the product that the record belongs to.

    `product_key` is the product's minimum record key, `product_records` is its record count, and
    `catalog_uuid` is its minimum catalog UUID, or null if the product is new. A scraped row without an id
    is a separate record, keyed by a content hash. Rows are linked individually and each record is assigned
    by its most complete row, so a reused id cannot merge two products.
    """
    indexed_rows = _union_sources(scrape, vendor, catalog).withColumn(
        "row", monotonically_increasing_id()
    )
    evidence = materialize(indexed_rows, "evidence")
    rows = evidence.select(
        "row", "source", "source_id", "name_key", "codes", "description"
    )
    clustered = materialize(
        cluster_by_shared_keys(rows, _match_keys(evidence), "row").drop("row"),
        "clustered",
    )
    assignments = _merge_incomplete_groups(_merge_similar_groups(clustered)).select(
        "source", "source_id", "detail", "component"
    )
    members = latest_per_key(assignments, ["source", "source_id"], ["detail"])
    products = members.groupBy("component").agg(
        F.min(concat_ws(":", "source", "source_id")).alias("product_key"),
        count("*").alias("product_records"),
        F.min(when(col("source") == "catalog", col("source_id"))).alias("catalog_uuid"),
    )
    resolved = lookup_join(members, products, "component", "inner")
    return resolved.select(
        "source", "source_id", "product_key", "product_records", "catalog_uuid"
    )


def _union_sources(
    scrape: DataFrame, vendor: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Union the three sources in a common schema: name tokens, hashed description tokens and typed `codes`."""
    null_string = lit(None).cast("string")
    scrape_rows = _standardize_source(
        scrape,
        "scrape",
        coalesce(as_text("product_id"), fingerprint(*scrape.columns)),
        _name_words(col("brand"), "product_name"),
        col("description"),
        [
            (_LISTING_SOURCE, as_text("product_id")),
            ("barcode", normalize_barcode("gtin")),
            ("model", normalize_product_code("model")),
            ("sku", normalize_product_code("store_sku")),
        ],
    )
    # Spreadsheets pad listing ids with spaces or zeros, or turn them into decimals.
    listing_id = nullif(
        regexp_extract("external_product_id", r"^\s*0*(\d+)(\.0+)?\s*$", 1), lit("")
    )
    vendor_rows = _standardize_source(
        vendor,
        "vendor",
        as_text("vendor_product_id"),
        _name_words(col("brand_name"), "title"),
        col("description"),
        [
            (_LISTING_SOURCE, listing_id),
            ("barcode", normalize_barcode("upc")),
            ("sku", normalize_product_code("store_sku")),
        ],
    )
    catalog_rows = _standardize_source(
        catalog,
        "catalog",
        col("product_uuid"),
        _name_words(null_string, "manufacturer_product_name"),
        null_string,
        [
            ("barcode", normalize_barcode("upc")),
            *(
                ("model", normalize_product_code(name))
                for name in MANUFACTURER_IDENTIFIERS
            ),
        ],
    )
    return scrape_rows.union(vendor_rows).union(catalog_rows).distinct()


def _name_words(brand: Column, name: str) -> Column:
    """Tokenize a name together with its brand, which some sources omit. Return null if the name has no tokens."""
    return when(size(words(name)) > 0, words(concat_ws(" ", brand, name)))


def _standardize_source(
    df: DataFrame,
    source: str,
    source_id: Column,
    name: Column,
    description: Column,
    codes: list[tuple[str, Column]],
) -> DataFrame:
    typed_codes = array(
        *(struct(lit(kind).alias("kind"), code.alias("code")) for kind, code in codes)
    )
    standardized = df.select(
        lit(source).alias("source"),
        source_id.alias("source_id"),
        name.alias("name"),
        transform(words(description), lambda word: F.hash(word)).alias("description"),
        array_distinct(
            F.filter(typed_codes, lambda entry: entry["code"].isNotNull())
        ).alias("codes"),
    )
    return standardized.withColumn("name_key", hash_or_null("name"))


def _completeness_order() -> Column:
    """Return a sort key that orders rows by completeness."""
    return struct(size("codes"), "name_key", xxhash64("codes", "description")).alias(
        "detail"
    )


def _match_keys(evidence: DataFrame) -> DataFrame:
    """Generate the match keys (`one`, `other`, `variant`) that link each `row` to other rows.

    Every key combines a code, `one`, with a second attribute. Rows are therefore shuffled once per code, and the
    much larger set of keys is generated and mostly resolved within each partition.
    """
    row_barcode = array_min(_codes_of("barcode"))
    content_hash = xxhash64(
        "name_key", F.filter("codes", lambda code: code["kind"] != _LISTING_SOURCE)
    )
    secondary_codes = F.filter("codes", lambda code: code["kind"] != col("kind"))

    def hash_secondary_codes(*, listings: bool) -> Column:
        return transform(
            F.filter(
                secondary_codes,
                lambda code: (code["kind"] == _LISTING_SOURCE) == listings,
            ),
            hash_or_null,
        )

    code_rows = _with_reliable_codes(evidence).select(
        "row",
        "piece",
        xxhash64("kind", "code").alias("one"),
        array_join("name", " ").alias("name"),
        hash_secondary_codes(listings=True).alias("listings"),
        hash_secondary_codes(listings=False).alias("seconds"),
        # A listing is still the same product after a barcode change, so its keys skip the barcode conflict check.
        when(col("kind") != _LISTING_SOURCE, row_barcode).alias("barcode"),
        when(
            (col("kind") != _LISTING_SOURCE) & row_barcode.isNull(), content_hash
        ).alias("content"),
    )
    num_partitions = max(
        int(evidence.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        evidence.count() // _ROWS_PER_TASK,
    )
    code_window = Window.partitionBy("one", "piece")
    # Fuzzy name keys are needed only where a code may have several names.
    names_may_vary = isnotnull("piece") | (
        F.min("name").over(code_window) != F.max("name").over(code_window)
    )
    code_rows = code_rows.repartition(num_partitions, "one", "piece").withColumns(
        {"loose": names_may_vary, "words": split("name", " ")}
    )

    leave_one_out_hashes = transform(
        "words", lambda word: xxhash64(array_remove("words", word))
    )
    fuzzy_name_keys = when(
        col("loose") & (size("words") > 1), leave_one_out_hashes
    ).otherwise(array())
    secondary_keys = concat(
        "listings",
        "seconds",
        array_compact(array(hash_or_null("words"))),
        fuzzy_name_keys,
    )
    keys = code_rows.withColumn(
        "other", explode(array_distinct(secondary_keys))
    ).select(
        "row",
        "piece",
        "one",
        "other",
        when(~array_contains("listings", col("other")), col("barcode")).alias(
            "barcode"
        ),
        coalesce(hash_or_null("barcode"), "content").alias("variant"),
    )
    return _split_by_barcode(materialize(_compact_match_keys(keys), "match-keys"))


def _compact_match_keys(keys: DataFrame) -> DataFrame:
    """Reduce `keys`, partitioned by `one` and `piece`, to a smaller set that produces the same links.

    An unsalted key with at most one distinct barcode links all of its rows. It is replaced by its minimum row id,
    which collapses a product's many keys into one, or dropped if it has only one row.
    """
    key_window = Window.partitionBy("other", "one", "piece")
    is_resolved = isnull("piece") & F.min("barcode").over(key_window).eqNullSafe(
        F.max("barcode").over(key_window)
    )
    row_id_bounds = {
        "hub": F.min("row").over(key_window),
        "last": F.max("row").over(key_window),
    }
    flagged = keys.withColumns({"clear": is_resolved, **row_id_bounds})
    is_unresolved = ~col("clear")
    compacted = flagged.where(is_unresolved | (col("hub") != col("last"))).select(
        "row",
        when(is_unresolved, col("one")).otherwise(col("hub")).alias("one"),
        when(is_unresolved, col("other")).otherwise(0).alias("other"),
        *(
            when(is_unresolved, col(name)).alias(name)
            for name in ("barcode", "variant")
        ),
    )
    return compacted.distinct()


def _codes_of(kind: str) -> Column:
    return F.filter("codes", lambda code: code["kind"] == kind)["code"]


def _with_reliable_codes(evidence: DataFrame) -> DataFrame:
    """Explode each row by `kind` and `code`, dropping codes whose rows vary too much to be one product.

    Variation is measured by distinct barcodes, or by name, model and SKU for rows without one. A barcode itself
    is dropped only if at least two of those three vary too much. `piece` is the salt, set only for hot codes.
    """
    key_cols = ["kind", "code"]
    code_rows = evidence.select("*", inline("codes"))
    code_counts = code_rows.groupBy(*key_cols).agg(count("*").alias("holders"))
    frequent_codes = materialize(
        code_counts.where(col("holders") > _MAX_EXPECTED_VARIANTS), "popular-codes"
    )
    is_barcode = col("kind") == "barcode"
    attrs = {
        kind: hash_or_null(array_min(_codes_of(kind))) for kind in _IDENTIFIERS
    } | {"name": col("name_key")}
    attr_structs = {
        name: struct(lit(name).alias("trait"), value.alias("value"))
        for name, value in attrs.items()
    }
    by_barcode = when(
        ~is_barcode & attrs["barcode"].isNotNull(), array(attr_structs["barcode"])
    )
    code_attrs = code_rows.select(
        *key_cols, by_barcode.otherwise(array(*attr_structs.values())).alias("traits")
    )
    attr_values = (
        lookup_join(code_attrs, frequent_codes, key_cols, "left_semi")
        .select(*key_cols, inline("traits"))
        .dropna()
        .distinct()
    )
    high_cardinality = (
        attr_values.groupBy(*key_cols, "trait")
        .count()
        .where(col("count") > _MAX_EXPECTED_VARIANTS)
    )
    unreliable_codes = (
        high_cardinality.groupBy(*key_cols)
        .agg((count("*") > is_barcode.cast("int")).alias("common"))
        .where("common")
    )
    flagged_codes = lookup_join(frequent_codes, unreliable_codes, key_cols).where(
        col("common") | (col("holders") > _ROWS_PER_CHUNK)
    )
    reliable_rows = lookup_join(
        code_rows, materialize(flagged_codes, "unusual-codes"), key_cols
    ).where(isnull("common"))
    return reliable_rows.withColumn(
        "piece", pmod(xxhash64("row"), ceil(col("holders") / _ROWS_PER_CHUNK))
    )


def _split_by_barcode(keys: DataFrame) -> DataFrame:
    """Keep `variant` only for keys with conflicting barcodes, so that those keys link only equal variants.

    Barcodes are consistent if all are within one typo of the most frequent. Three or more with a tie
    for most frequent are treated as a series of size variants.
    """
    key_cols = ["one", "other"]
    barcode_counts = keys.dropna(subset="barcode").groupBy(*key_cols, "barcode").count()
    top_barcodes = barcode_counts.groupBy(*key_cols).agg(
        F.max(struct("count", "barcode"))["barcode"].alias("favourite"),
        F.max("count").alias("most"),
        count("*").alias("spellings"),
    )
    other_barcodes = lookup_join(
        barcode_counts, top_barcodes.where("spellings > 1"), key_cols, "inner"
    ).where("barcode != favourite")
    is_typo = arrays_overlap(
        typo_signatures(col("barcode")), typo_signatures(col("favourite"))
    )
    is_series = (col("spellings") > 2) & (col("count") == col("most"))
    conflicting_keys = (
        other_barcodes.where(~is_typo | is_series)
        .select(*key_cols, lit(True).alias("disputed"))
        .distinct()
    )
    flagged = lookup_join(
        keys, materialize(conflicting_keys, "disputed-keys"), key_cols
    )
    return flagged.select(
        "row",
        *key_cols,
        when(col("disputed"), col("variant")).otherwise(0).alias("variant"),
    )


def _filter_multi_value_groups(
    df: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    """Keep the rows of groups that have more than one distinct value of `value_col`."""
    groups = df.groupBy(*group_cols).agg(
        (F.min(value_col) != F.max(value_col)).alias("varies")
    )
    return lookup_join(df, groups.where("varies"), group_cols, "left_semi")


def _merge_similar_groups(members: DataFrame) -> DataFrame:
    """Merge each group with its unique best match that has identifiers, or with its top match if neither has any."""
    is_strongest = (
        rank().over(Window.partitionBy("node").orderBy(desc("strength"))) == 1
    )
    candidates = _fuzzy_match_candidates(
        materialize(_fuzzy_match_keys(members), "near-keys")
    ).withColumn("strongest", is_strongest)
    best_matches = (
        candidates.where("strongest")
        .groupBy("node", "kinds")
        .agg(
            F.max("other").alias("other"),
            count_if(col("other.kinds") > 0).alias("fitting"),
        )
        .where(col("fitting") <= 1)
    )
    best_matches = materialize(
        best_matches.withColumn("hub", col("other.component")), "near-choices"
    )
    # Groups with equally many identifier types must be mutual best matches, or one could link two conflicting groups.
    are_peers = (col("kinds") > 0) & (col("kinds") == col("other.kinds"))
    mutual_matches = (
        best_matches.where(are_peers)
        .select("node", "hub")
        .intersect(best_matches.select("hub", "node"))
    )
    edges = best_matches.where(~are_peers).select("node", "hub").union(mutual_matches)
    products = connected_components(edges).toDF("component", "product")
    joined = lookup_join(
        members.select(
            "source", "source_id", "codes", _completeness_order(), "component"
        ),
        products,
        "component",
    )
    return materialize(
        joined.withColumn("component", coalesce("product", "component")).drop(
            "product"
        ),
        "joined",
    )


def _fuzzy_match_candidates(blocking_keys: DataFrame) -> DataFrame:
    """Pair each group (`node`) with matches (`other`) that have at least as many identifier `kinds`, scored by `strength`.

    Match selection depends only on the top-ranked match and on whether a second one exists. Pairs that
    affect neither are pruned.
    """
    blocking_keys = _filter_multi_value_groups(blocking_keys, ["key"], "node")
    queries = blocking_keys.withColumn(
        "slot", explode(_identifier_compatibility_keys(asking=True))
    )
    queries = materialize(queries.drop("key", "identifiers"), "asked-slots")
    candidates = blocking_keys.select(
        explode(_identifier_compatibility_keys(asking=False)).alias("slot"),
        col("standing").alias("other"),
        col("code").alias("other_code"),
        col("description").alias("other_description"),
    )

    def keep_top_candidates(df: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(desc("other"))
        )
        return df.withColumn("place", row_number).where(col("place") <= 3).drop("place")

    def score_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        strength = (
            when(col("code") != col("other_code"), 3)
            .when(
                jaccard("description", "other_description")
                >= _WORD_SIMILARITY_THRESHOLD,
                2,
            )
            .when(col("code") == col("other_code"), 1)
        )
        pairs = lookup_join(left, right, "slot", "inner").where(
            "other.component != node AND other.kinds >= standing.kinds"
        )
        return pairs.select(
            "node", "standing.kinds", "other", strength.alias("strength")
        )

    # Candidates with the same slot, code and description match the same groups, so three suffice to detect ambiguity.
    candidates = materialize(
        keep_top_candidates(candidates, "slot", "other_code", "other_description"),
        "offered-slots",
    )
    description_queries = queries.where(col("code").isNull())
    code_queries = queries.where(col("code").isNotNull())
    # The top candidates usually resolve a block of similar descriptions. Otherwise, fall back to comparing all.
    top_pairs = materialize(
        score_pairs(
            description_queries, keep_top_candidates(candidates, "slot")
        ).distinct(),
        "probed-pairs",
    )
    is_match = col("strength").isNotNull()
    is_ambiguous = count_if(is_match & (col("other.kinds") > 0)) > 1
    has_top_match = (F.max("other.kinds") == 0) & (
        F.max(when(is_match, col("other"))) == F.max("other")
    )
    resolved_nodes = (
        top_pairs.groupBy("node")
        .agg((is_ambiguous | has_top_match).alias("decided"))
        .where("decided")
    )
    remaining_pairs = score_pairs(
        code_queries.unionByName(
            anti_join(description_queries, resolved_nodes, "node")
        ),
        candidates,
    )
    return top_pairs.union(remaining_pairs).where(is_match).distinct()


def _identifier_compatibility_keys(*, asking: bool) -> Column:
    """Split `key` into sub-blocks. A query (`asking`) and a candidate share one unless two identifier types conflict."""
    wildcard, missing = lit("*"), lit("-")

    def build_tokens(kind_index: int) -> Column:
        codes = col("identifiers")[kind_index]
        if asking:
            return when(size(codes) > 0, array_append(codes, missing)).otherwise(
                array(wildcard)
            )
        return when(size(codes) > 0, array_append(codes, wildcard)).otherwise(
            array(missing, wildcard)
        )

    def build_pair_keys(first: int, second: int) -> Column:
        def hash_token_pairs(token: Column) -> Column:
            return transform(
                build_tokens(second),
                lambda other_token: xxhash64(
                    "key", lit(first), token, lit(second), other_token
                ),
            )

        return flatten(transform(build_tokens(first), hash_token_pairs))

    return concat(
        *(
            build_pair_keys(*kind_pair)
            for kind_pair in combinations(range(len(_IDENTIFIERS)), 2)
        )
    )


def _fuzzy_match_keys(members: DataFrame) -> DataFrame:
    """Generate each blocking `key`, with its `code` or `description`, for groups (`node`) that share a name.

    `standing` ranks the groups by their number of identifier types, and then by a hash of their own rows.
    """

    def get_min_max_codes(kind: str) -> Column:
        codes = _codes_of(kind)
        return array_compact(array(F.min(array_min(codes)), F.max(array_max(codes))))

    named_rows = members.select("name_key", "component", "codes", "description").dropna(
        subset="name_key"
    )
    shared_name_rows = materialize(
        _filter_multi_value_groups(named_rows, ["name_key"], "component"), "namesakes"
    )
    # Exclude listing ids: near-identical ids are different listings, not typos.
    code_rows = shared_name_rows.select("*", inline("codes")).where(
        col("kind") != _LISTING_SOURCE
    )
    typo_keys = explode(typo_signatures(col("code"), col("name_key"), col("kind")))
    band_rows = shared_name_rows.withColumn(
        "band", explode(minhash_signatures("description", _BANDS, _BAND_SIZE))
    )
    null_code = lit(None).cast("string").alias("code")
    description_keys = band_rows.select(
        "component", xxhash64("name_key", "band").alias("key"), null_code, "description"
    )
    blocking_keys = description_keys.union(
        code_rows.select("component", typo_keys, "code", lit(None))
    ).distinct()
    identifiers = F.filter("codes", lambda code: code["kind"] != _LISTING_SOURCE).alias(
        "codes"
    )
    rows = members.select(
        "component",
        identifiers,
        xxhash64("source", "source_id", _completeness_order()).alias("digest"),
    )
    groups = semi_join(rows, shared_name_rows, "component").groupBy("component")
    groups = groups.agg(
        array(*map(get_min_max_codes, _IDENTIFIERS)).alias("identifiers"),
        F.min("digest").alias("digest"),
    )
    kind_count = size(F.filter("identifiers", lambda codes: size(codes) > 0)).alias(
        "kinds"
    )
    groups = groups.select(
        "component",
        "identifiers",
        struct(kind_count, "digest", "component").alias("standing"),
    )
    return lookup_join(blocking_keys, groups, "component", "inner").withColumnRenamed(
        "component", "node"
    )


def _merge_incomplete_groups(members: DataFrame) -> DataFrame:
    """Merge each group with no name or no identifiers into a complete group, if exactly one shares a code or name."""
    name_key = col("detail.name_key")
    is_complete = bool_or(name_key.isNotNull()) & bool_or(
        exists("codes", lambda code: code["kind"] != _LISTING_SOURCE)
    )
    incomplete_groups = (
        members.groupBy("component")
        .agg(is_complete.alias("complete"))
        .where(~col("complete"))
    )
    row_keys = array_compact(
        array_append(transform("codes", hash_or_null), name_key)
    ).alias("clues")
    match_keys = lookup_join(
        members.select("component", row_keys),
        materialize(incomplete_groups, "fragments"),
        "component",
    )
    match_keys = match_keys.select(
        "component",
        isnull("complete").alias("complete"),
        explode("clues").alias("clue"),
    )
    targets_by_key = (
        match_keys.where("complete")
        .groupBy("clue")
        .agg(F.min("component").alias("owner"), F.max("component").alias("rival"))
    )
    candidates = (
        lookup_join(match_keys.where(~col("complete")), targets_by_key, "clue", "inner")
        .groupBy("component")
        .agg(F.min("owner").alias("owner"), F.max("rival").alias("rival"))
    )
    unique_matches = materialize(
        candidates.where(col("owner") == col("rival")).drop("rival"), "adoptions"
    )
    return lookup_join(members, unique_matches, "component").withColumn(
        "component", coalesce("owner", "component")
    )
