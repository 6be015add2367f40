"""Synthetic annotated sentences for training the PII model when no labelled data is available."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    pmod,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.pii_candidates import extract_digits, luhn_remainder

# Each template placeholder is replaced with a random value from its alphabet. A trailing ! is a Luhn check digit.
_ALPHABETS = {
    "#": "0123456789",
    "N": "23456789",
    "C": "456",
    "H": "0123456789abcdef",
    "W": ("ann", "look", "smith", "office", "example", "northwind", "international"),
    "T": ("com", "org", "net", "info", "de", "co.uk"),
}

# Formats that identify their PII kind regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": ("W.W [at] W [dot] T", "W##(at)W.T", "W at W dot T", "W @ W.T"),
    "ip": (
        "2HHH:HHH:HHHH:HHHH:HHHH:HHH:HHHH:HHHH",
        "2HHH:HHHH::HHHH:HH",
        "fe80::HHHH:HHH:HHHH:HHHH",
        "2HHH:HHH::#",
    ),
    "card": (
        "C##############!",
        "C### #### #### ###!",
        "C###-####-####-###!",
        "C###.####.####.###!",
        "2N#############!",
        "37############!",
        "34## ###### ####!",
        "36##-######-###!",
    ),
    "phone": (
        "(###) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "+1 (###) N##-####",
        "0# ## ## ## ##",
        "0N# #### ####",
    ),
    "ssn": ("###-##-####",),
}
# Formats that count as PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "email": ("W at W.T",),
    "phone": ("N##N######", "N## N## ####", "N##-####", "0N##/#######", "N## ### ###"),
    "ssn": ("#########", "### ## ####"),
}
# Non-PII formats that resemble PII: dates, times, amounts, ranges, versions and codes. A trailing ? is a
# digit that fails the Luhn check.
_HARD_NEGATIVE_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.20##",
    "0#/2#/19##",
    "20##-1#-0# 1#:##:##",
    "19##-20##",
    "(19##) ###-###",
    "N ### ###",
    "N#.###.###",
    "N#####.##",
    "#.###############",
    "N##.N##.N##.9##",
    "N##.##.1##.9##",
    "1#.#.#####.###",
    "978-#-####-####-#",
    "1############",
    "###############?",
    "C##############?",
    "C### #### #### ###?",
    "37############?",
    "######################",
    "C########### C###################",
    "# # # # # # # # # # # # # # # # # # # # # #",
    "N###-####-##",
    "## ## ## # ###",
    "HH:HH:HH:HH:HH:HH",
    "HHHa#########bHHHH",
    "HHHcC###############eHH",
    "########fHHHHHHH",
    "W at W.W",
    "W at #.##",
    "W at W.##",
    "W at N##.N#.9##.##",
)
_PII_PREFIXES = {
    "email": ("email ", "E-mail: ", "contact ", "write to "),
    "ip": ("IP ", "host ", "client address ", "ssh "),
    "card": ("card ", "Visa ", "credit card no. ", "Amex: "),
    "phone": ("call ", "Tel. ", "phone: ", "my mobile is ", "fax "),
    "ssn": ("SSN ", "ssn: ", "social security number "),
}
_NEUTRAL_PREFIXES = ("", "and ", "it was ", "see\n", "| ", '"', "then!! ", "of 12 ")
_NON_PII_PREFIXES = (
    "order ",
    "invoice #",
    "tracking no. ",
    "serial ",
    "ISBN ",
    "version ",
    "total $",
    "id=",
    "visit ",
)
_SUFFIXES = (
    "",
    ".",
    ", and so on",
    " today",
    "\nNext",
    " | more",
    '"',
    "!! more",
    " 24 hours",
)


def generate_synthetic_examples(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Generate `count` rows of `text` and ground-truth `spans`, each with one PII value or hard negative."""
    ambiguous_templates = [
        template
        for templates in _AMBIGUOUS_TEMPLATES.values()
        for template in templates
    ]
    cases = [
        *(
            (kind, templates, (*_PII_PREFIXES[kind], *_NEUTRAL_PREFIXES))
            for kind, templates in _UNAMBIGUOUS_TEMPLATES.items()
        ),
        *(
            (kind, templates, _PII_PREFIXES[kind] * 2)
            for kind, templates in _AMBIGUOUS_TEMPLATES.items()
        ),
        (
            "",
            (*_HARD_NEGATIVE_TEMPLATES, *ambiguous_templates),
            (*_NEUTRAL_PREFIXES, *_NON_PII_PREFIXES),
        ),
    ]
    encoded_cases = [
        f"{kind}\t{template}\t{prefix}"
        for kind, templates, prefixes in cases
        for template in templates
        for prefix in prefixes
    ]
    case_fields = split(_choice(encoded_cases, lit("template")), "\t")
    sampled_df = spark.range(count).withColumns(
        {name: case_fields[i] for i, name in enumerate(("kind", "shape", "cue"))}
    )
    filled_df = sampled_df.withColumn(
        "body", _fill_template(regexp_replace("shape", r"[!?]\z", ""))
    )
    check_digit = 10 - luhn_remainder(concat(extract_digits(col("body")), lit("0")))
    invalid_digit = check_digit + 1 + col("id") % 9
    last_digit = when(col("shape").endswith("!"), check_digit).when(
        col("shape").endswith("?"), invalid_digit
    )
    value = concat_ws("", "body", last_digit % 10)
    start = length("cue")
    span = struct("kind", start.alias("start"), (start + length(value)).alias("end"))
    return filled_df.select(
        concat("cue", value, _choice(_SUFFIXES, lit("ending"))).alias("text"),
        when(col("kind") != "", array(span)).otherwise(array()).alias("spans"),
    )


def _choice(options: Sequence[str], salt: Column) -> Column:
    """Select an option deterministically by hashing the row's `id` with a salt."""
    return split(lit("~".join(options)), "~")[
        pmod(xxhash64("id", salt), lit(len(options))).cast("int")
    ]


def _fill_template(template: Column) -> Column:
    def fill_placeholder(character: Column, index: Column) -> Column:
        replacements = (
            when(character == placeholder, _choice(alphabet, index))
            for placeholder, alphabet in _ALPHABETS.items()
        )
        return coalesce(*replacements, character)

    return array_join(transform(split(template, ""), fill_placeholder), "")
