"""Finding credentials, and telling live ones from copied examples by who else in the corpus has them.

A key from a tutorial turns up under many owners, while a leaked one belongs to one owner, however many of their
repositories hold it. Only digests of the values are stored and shuffled. Everything runs on built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_position,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from tillroll.llm.columns import let, sort_by
from tillroll.llm.spans import find_matches, flag_nested_spans
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize


class Detector(NamedTuple):
    """A pattern, the group of it that is the credential, and the least length of that group.

    A match of a `base` detector is always reported, and any other only if it is judged to be live.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    base: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
        True,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", 20, base=True),
    Detector("hex", r"[0-9a-f]{24,}", 24, base=True),
    # The published prefixes of tokens for code hosting, chat, payment, cloud and package services.
    Detector(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_)[\w-]++",
        24,
    ),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]++", 40),
    Detector("bearer", r"Bearer ([\w.~+/=-]++)", 20, 1),
    Detector("url", r"://[\w.%+-]++:([\w.%+!$&*=~-]++)@", 6, 1),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)",
        64,
        1,
    ),
)
KINDS = [detector.kind for detector in DETECTORS]

_PLACEHOLDER = r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxx|123456|abcdef|\Apassword"


@dataclass(frozen=True)
class OwnershipRule:
    """How a value is judged.

    It is an `example` if `example_owners` owners have it, or several owners in `example_repositories`
    repositories. Otherwise it is `live` if it looks generated: it has a digit or is long, has `min_entropy`
    bits per character and holds no filler such as 'changeme'. Anything else is a `placeholder`.
    """

    example_owners: int = 3
    example_repositories: int = 20
    min_entropy: float = 2.5


def scan_secrets(
    docs: DataFrame,
    repository: Column | str,
    owner: Column | str,
    rule: OwnershipRule = OwnershipRule(),
) -> DataFrame:
    """For each row its `doc_id` and the `secrets` in its whole text, by start and then in the order of `KINDS`.

    Each has the `kind`, `start` and `end` of the match, whether it is a `base` one, the SHA-256 `digest` of the
    credential, the numbers of distinct `owners` and `repositories` that have it, and the `verdict`. They can be
    masked with `spans.redact`. A match that is not a base one is left out if it lies within another.

    Null and empty texts have no secrets, and very long ones are scanned to their end. Unknown owners count as one
    owner, and an owner's unknown repositories as one repository. Repeated rows are all returned and raise no
    count. Other columns are ignored, and an empty table gives no rows.
    """
    scanned = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        struct(owner, repository)
        .cast("struct<owner: string, repository: string>")
        .alias("home"),
        concat(
            *(_find_candidates(col("text"), detector, rule) for detector in DETECTORS)
        ).alias("candidates"),
    )
    scanned = materialize(scanned, "secret-candidates")
    candidates = scanned.select("row", "doc_id", "home.*", inline("candidates"))

    owners = col("owners")
    repositories = col("repositories")
    copied = (owners >= rule.example_owners) | (owners > 1) & (
        repositories >= rule.example_repositories
    )
    verdict = (
        when(copied, "example").when(col("looks_live"), "live").otherwise("placeholder")
    )
    judged = lookup_join(
        candidates, count_ownership(candidates), "digest", "inner"
    ).withColumn("verdict", verdict)
    secret = struct(
        "kind", "start", "end", "base", "digest", owners, repositories, "verdict"
    )
    reported = collect_list(when(col("base") | (col("verdict") == "live"), secret))
    found = (
        judged.groupBy("row", "doc_id")
        .agg(_drop_nested_and_sort(reported).alias("secrets"))
        .drop("row")
    )
    return found.union(scanned.where(size("candidates") == 0).select("doc_id", array()))


def count_ownership(candidates: DataFrame) -> DataFrame:
    """Per `digest`, how many distinct `owners` and `repositories` have it.

    Each step aggregates before its shuffle, so a value that a third of the corpus holds is no burden.
    """
    per_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    return per_owner.groupBy("digest").agg(
        count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def _find_candidates(text: Column, detector: Detector, rule: OwnershipRule) -> Column:
    def describe(match: Column, credential: Column) -> Column:
        candidate = struct(
            lit(detector.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            lit(detector.base).alias("base"),
            sha2(credential, 256).alias("digest"),
            _looks_live(credential, rule).alias("looks_live"),
        )
        return when(length(credential) >= detector.min_length, candidate)

    def from_match(match: Column) -> Column:
        credential = regexp_extract(match["value"], detector.pattern, detector.group)
        return let(credential, lambda value: describe(match, value))

    return array_compact(transform(find_matches(text, detector.pattern), from_match))


def _looks_live(value: Column, rule: OwnershipRule) -> Column:
    def add_character(entropy: Column, character: Column) -> Column:
        share = 1 - length(replace(value, character)) / length(value)
        return entropy - let(share, lambda part: part * log2(part))

    entropy = aggregate(array_distinct(split(value, "")), lit(0.0), add_character)
    return (
        (value.rlike("[0-9]") | (length(value) >= 20))
        & ~value.rlike(_PLACEHOLDER)
        & (entropy >= rule.min_entropy)
    )


def _drop_nested_and_sort(secrets: Column) -> Column:
    """Drop the further matches that lie within another, and sort the rest."""

    def place(secret: Column) -> list[Column]:
        return [secret["start"], array_position(lit(KINDS), secret["kind"])]

    kept = F.filter(
        flag_nested_spans(sort_by(secrets, place)),
        lambda secret: secret["base"] | ~secret["nested"],
    )
    return transform(sort_by(kept, place), lambda secret: secret.dropFields("nested"))
