"""Licence detection by sentence matching (based on German, Manabe and Inoue, 2010).

A text is split into sentences, each is normalised and mapped to the ID of a known licence
sentence, and the sequence of IDs is matched against ordered rules. This distinguishes licences
that share most of their wording and ignores licences that are only mentioned.

The scan is a single projection of built-in Spark expressions, so no text is shuffled.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billgauge.llm.corpus import select_texts
from billgauge.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    RESERVED,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# A sentence ends at ".", "!" or "?" before whitespace, except in "v. 2.0". It also ends at a line
# break after a colon, or before a blank line, a "License:" field, an SPDX tag or a copyright line.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\bv\.)(?:\s|$)"
    r"|:[ \t\r]*+\n"
    r"|\n[ \t\r#*/;-]*+(?:\n|(?=licen[sc]e:|spdx-|copyright\s+(?:\(c\)|©|\d)))"
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Detect licences in each document's full ``text``; see :mod:`license_rules` for parameters.

    Returns ``doc_id``; ``sentences``, the sentence IDs in order, with ``unknown`` for unrecognised
    sentences that mention a licence; the distinct ``licenses`` in order of appearance; and the
    ``category`` of the most restrictive one. "All rights reserved" sets the category only if no
    licence is granted. The category is ``unknown`` if there are licence sentences but no rule
    matches, and null if there are none or the text is null.
    """
    keyword_regex = "|".join(map(re.escape, keywords))
    rule_patterns = [_rule_to_regex(rule) for rule in rules]

    def extract_candidate_sentences(text: Column) -> Column:
        has_keyword = F.exists(
            F.lit(list(keywords)), lambda keyword: text.contains(keyword)
        )
        candidates = F.filter(
            F.split(text, _SENTENCE_END_PATTERN),
            lambda sentence: sentence.rlike(keyword_regex),
        )
        return F.when(has_keyword, candidates).otherwise(F.array())

    def identify_sentence(sentence: Column) -> Column:
        cases = [
            F.when(sentence.rlike(pattern), name)
            for name, pattern in sentence_patterns.items()
        ]
        return F.coalesce(*cases, F.when(sentence.contains(" license"), UNKNOWN))

    def resolve_license(match: Column) -> Column:
        license_structs = (
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(rule.category).alias("category"),
            )
            for rule in rules
        )
        return F.coalesce(
            *map(
                F.when, (match.rlike(f"^{p}$") for p in rule_patterns), license_structs
            )
        )

    candidates = F.transform(F.array(F.lower("text")), extract_candidate_sentences)[0]
    sentence_ids = F.array_compact(
        F.transform(F.transform(candidates, _normalize_sentence), identify_sentence)
    )
    id_sequence = F.concat(F.lit("<"), F.array_join("sentences", "><"), F.lit(">"))
    matches = F.regexp_extract_all(id_sequence, F.lit("|".join(rule_patterns)), 0)
    precedence = F.lit(
        [*(name for name in CATEGORIES[::-1] if name != RESERVED), RESERVED]
    )
    category = F.coalesce(
        F.get(F.array_intersect(precedence, "found.category"), 0),
        F.when(F.size("sentences") > 0, UNKNOWN),
    )
    return (
        select_texts(docs)
        .select("doc_id", sentence_ids.alias("sentences"))
        .withColumn("found", F.transform(matches, resolve_license))
        .select(
            "doc_id",
            F.array_distinct("found.license").alias("licenses"),
            category.alias("category"),
            "sentences",
        )
    )


def _normalize_sentence(sentence: Column) -> Column:
    cleaned = F.regexp_replace(
        F.concat(F.lit(" "), sentence, F.lit(" ")), r"[^\p{L}\p{N}+]+", " "
    )
    return F.replace(cleaned, F.lit("licence"), F.lit("license"))


def _rule_to_regex(rule: LicenseRule) -> str:
    """Convert a rule to a regular expression over sentence IDs in angle brackets."""
    return "".join(
        f"(?:<{re.escape(name.rstrip('?'))}>)" + "?" * name.endswith("?")
        for name in rule.sentences.split()
    )
