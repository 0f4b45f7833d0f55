"""Exact and near-duplicate line removal based on edit distance.

Two lines within k edits share a variant that each produces by deleting at most k characters. Each
line emits its hashed deletion variants as join keys, and the distance is verified after the join.

A line has one single-deletion variant per character, far too many to shuffle for a whole corpus.
However, a single edit affects only one segment of a line. Lines are therefore first joined on the
text outside one half, then on the text outside a segment of that half, and so on. The excluded
segment is the *core* and the surrounding text is its *context*. Only short cores whose context is
shared with another line emit variants. This pruning introduces no false negatives.

Exact duplicates and matching halves are found using hashes alone. The texts are shuffled once to
join with these results, and only the few documents with a candidate line are processed further.

This module uses only built-in Spark expressions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billgauge.llm.corpus import (
    select_texts_with_passthrough,
    has_word,
    explode_lines,
    join_annotations,
    remove_lines,
)
from billgauge.llm.runtime import save, saves_result
from billgauge.operators.joins import lookup, matching

# Shorter prose lines have only a few words, so a single edit can change their meaning.
PROSE_MIN_NEAR_LENGTH = 16

# Cores are repeatedly split into _PARTS segments until their width is at most _CORE_WIDTH.
_PARTS, _CORE_WIDTH = 16, 32


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_length: int = 1,
    carry: Sequence[str] = (),
    min_near_length: int = 1,
) -> DataFrame:
    """Remove each line of ``text`` that is within ``max_edits`` edits of an earlier line.

    Lines are split on ``\\n`` and ordered by ``doc_id`` and position, so duplicates within a
    document are removed too. An earlier line counts as a match even if it is itself removed. Edits
    are measured as Levenshtein distance on code points. Lines with no words, or shorter than
    ``min_length``, are kept and never matched. Non-identical lines match only if both have at least
    ``min_near_length`` characters; for prose, pass ``PROSE_MIN_NEAR_LENGTH``. Setting ``max_edits``
    above 1 emits ``length ** max_edits`` variants per distinct line, so it only suits short lines.

    Returns ``doc_id``, the passthrough columns in ``carry``, the remaining ``text``, ``n_lines``
    (lines containing a word), ``n_removed``, ``removed_lines`` (zero-based line numbers) and
    ``kept`` (false if the removals left no words). A null text stays null and has no lines.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    annotated = _marked(
        select_texts_with_passthrough(docs, carry),
        max_edits,
        min_length,
        min_near_length,
    )
    resolved_docs = annotated.filter("size(suspects) = 0").select(
        "carried", "text", "copies"
    )
    candidate_docs = annotated.filter("size(suspects) > 0").withColumn(
        "text", F.col("suspect_text")
    )
    verified_docs = join_annotations(
        candidate_docs, _near_copies(candidate_docs, max_edits)
    ).select("carried", "text", F.array_union("copies", _array_or_empty("near_copies")))
    removed_lines = F.sort_array("copies")
    n_lines = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), has_word))
    return (
        resolved_docs.union(verified_docs)
        .select(
            "carried.*",
            remove_lines(F.col("text"), removed_lines).alias("text"),
            n_lines.cast("long").alias("n_lines"),
            F.size(removed_lines).cast("long").alias("n_removed"),
            removed_lines.alias("removed_lines"),
        )
        .withColumn("kept", F.expr("n_removed = 0 OR n_removed < n_lines"))
    )


def _array_or_empty(name: str) -> Column:
    return F.coalesce(name, F.array())


@saves_result
def _marked(
    docs: DataFrame, max_edits: int, min_length: int, min_near_length: int
) -> DataFrame:
    """Add exact duplicate line numbers (``copies``) and near-duplicate candidates (``suspects``).

    Documents with candidates store their text in ``suspect_text``, so the text of either group can
    be read without scanning the other's.
    """
    has_candidates = F.size("suspects") > 0
    text = F.col("text")
    return (
        join_annotations(docs, _marks(docs, max_edits, min_length, min_near_length))
        .withColumns({name: _array_or_empty(name) for name in ("copies", "suspects")})
        .withColumns(
            {
                "text": F.when(~has_candidates, text),
                "suspect_text": F.when(has_candidates, text),
            }
        )
    )


@saves_result
def _marks(
    docs: DataFrame, max_edits: int, min_length: int, min_near_length: int
) -> DataFrame:
    line = F.col("line")
    fingerprint_cols = ["high", "low"]
    contexts = F.array(*(half["context"] for half in _split_line_halves(F.xxhash64)))
    hashed_lines = save(
        explode_lines(docs)
        .withColumn("length", F.length(line))
        .filter(F.col("length") >= min_length)
        .select(
            F.struct("doc_id", "line_no").alias("place"),
            *(F.xxhash64(F.lit(name), line).alias(name) for name in fingerprint_cols),
            F.when(F.col("length") >= min_near_length, contexts).alias("halves"),
        ),
        "lines",
    )
    first_occurrences = hashed_lines.groupBy(*fingerprint_cols).agg(
        F.min("place").alias("earliest"), F.count("*").alias("copies")
    )
    is_duplicate = F.coalesce(F.col("place") > F.col("earliest"), F.lit(False)).alias(
        "is_copy"
    )
    flagged_lines = save(
        lookup(
            hashed_lines, first_occurrences.filter("copies > 1"), fingerprint_cols
        ).select("place", "halves", is_duplicate),
        "judged",
    )
    duplicates = flagged_lines.filter("is_copy").select("place")
    distinct_lines = flagged_lines.filter("NOT is_copy AND halves IS NOT NULL")
    if max_edits == 1:
        halves = distinct_lines.select(
            "place", F.posexplode("halves").alias("half", "context")
        )
        candidates = _filter_shared_contexts(halves).drop("context")
    else:
        candidates = distinct_lines.selectExpr("place", "0 AS half").filter(
            F.lit(max_edits > 0)
        )
    line_no = F.col("place.line_no")
    half = F.col("half")
    return (
        duplicates.unionByName(candidates, allowMissingColumns=True)
        .groupBy(F.col("place.doc_id").alias("doc_id"))
        .agg(
            F.collect_list(F.when(half.isNull(), line_no)).alias("copies"),
            F.collect_list(F.when(half.isNotNull(), F.struct(line_no, half))).alias(
                "suspects"
            ),
        )
    )


@saves_result
def _near_copies(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return each document's candidate line numbers within ``max_edits`` of an earlier line."""

    def with_line_text(doc_lines: Column) -> Column:
        return F.transform(
            "suspects", lambda row: row.withField("line", doc_lines[row.line_no])
        )

    candidates = F.transform(F.array(F.split("text", "\n")), with_line_text)[0]
    lines = docs.select("doc_id", F.inline(candidates)).select(
        F.struct("doc_id", "line_no").alias("place"), "half", "line"
    )
    if max_edits == 1:
        cores = _find_candidate_cores(lines)
    else:
        cores = lines.selectExpr("place", "'' AS context", "line AS core")
    near_duplicates = _find_near_duplicate_cores(cores, max_edits).select("place.*")
    return near_duplicates.groupBy("doc_id").agg(
        F.collect_set("line_no").alias("near_copies")
    )


def _digest(*parts: Column) -> Column:
    return F.md5(F.concat_ws("\n", *parts))


def _narrow_core(
    parent: dict, part_index: Column, parts: int, hash_func: Callable
) -> dict[str, Column]:
    """Select one of ``parts`` segments as the new core and hash the rest into its context.

    A core is ``width`` characters long, or one more if it represents the longer line of a pair.
    The prefix is measured from the start and the suffix from the end, so both lines strip the same
    text regardless of where the edit falls within the segment.
    """
    core = parent["core"]
    width = parent["width"].cast("long")
    start, end = (
        (width * boundary / parts).cast("int")
        for boundary in (part_index, part_index + 1)
    )
    suffix_length = parent["width"] - end
    return {
        "context": hash_func(
            parent["context"],
            part_index,
            F.left(core, start),
            F.right(core, suffix_length),
        ),
        "core": F.substring(core, start + 1, F.length(core) - start - suffix_length),
        "width": end - start,
    }


def _split_line_halves(hash_func: Callable) -> list[dict[str, Column]]:
    """Split ``line`` in half, once to match lines of equal ``length`` and once for shorter ones."""
    widths = (F.col("length"), F.col("length") - 1)
    parents = [
        {"context": width, "core": F.col("line"), "width": width} for width in widths
    ]
    return [
        _narrow_core(parent, F.lit(half), 2, hash_func)
        for parent in parents
        for half in (0, 1)
    ]


def _filter_shared_contexts(df: DataFrame) -> DataFrame:
    return matching(df, df.groupBy("context").count().filter("count > 1"), ["context"])


def _find_candidate_cores(lines: DataFrame) -> DataFrame:
    """Return each short ``core`` in a line's ``half`` whose context is shared with another line."""
    half_structs = [
        F.struct(*(v.alias(k) for k, v in half.items()))
        for half in _split_line_halves(_digest)
    ]
    cores = save(
        lines.withColumn("length", F.length("line"))
        .select("place", F.array(*half_structs)[F.col("half")].alias("chosen"))
        .select("place", "chosen.*"),
        "cores",
    )
    is_wide = F.col("width") > _CORE_WIDTH
    short_cores = cores.filter(~is_wide)
    max_width = cores.agg(F.max("width")).first()[0] or 0
    parent = {name: F.col(name) for name in ("context", "core", "width")}
    while max_width > _CORE_WIDTH:
        parts = cores.filter(is_wide).withColumn(
            "part", F.explode(F.lit(list(range(_PARTS))))
        )
        parts = parts.withColumns(
            _narrow_core(parent, F.col("part"), _PARTS, _digest)
        ).drop("part")
        cores = save(_filter_shared_contexts(parts), "cores")
        short_cores = short_cores.unionByName(cores.filter(~is_wide))
        max_width = -(-max_width // _PARTS)
    return short_cores.drop("width")


def _with_deletion_variants(cores: DataFrame, max_edits: int) -> DataFrame:
    """Explode each core into its variants with up to ``max_edits`` characters deleted.

    Adds the deletion positions (``gaps``) and a hashed join ``key``.
    """
    variant = F.col("variant")
    deletions = F.col("gaps")
    position = F.col("gap")
    df = cores.withColumns(
        {"variant": F.col("core"), "gaps": F.array().cast("array<int>")}
    )
    for n_deleted in range(max_edits):
        # Deletion positions are non-decreasing. The end position means "no further deletions".
        end = F.length(variant)
        start = F.when(F.size(deletions) < n_deleted, end).otherwise(
            F.array_max(F.array_append(deletions, 0))
        )
        df = df.withColumn("gap", F.explode(F.sequence(start, end))).withColumns(
            {
                "variant": F.overlay(variant, F.lit(""), position + 1, 1),
                "gaps": F.when(
                    position < end, F.array_append(deletions, position)
                ).otherwise(deletions),
            }
        )
    return df.select(
        *cores.columns, deletions, F.xxhash64("context", variant).alias("key")
    )


def _find_near_duplicate_cores(cores: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each core that nearly duplicates an earlier one in the same context.

    The deletion positions that reduce two cores to the same variant bound their edit distance. The
    earliest core per variant and positions can therefore represent all the others, which avoids an
    all-pairs comparison within each variant's group.
    """
    variants = _with_deletion_variants(cores, max_edits)
    representatives = variants.groupBy("key", "gaps").agg(
        F.min(F.struct("place", "context", "core")).alias("other")
    )
    return (
        lookup(variants, representatives.drop("gaps"), ["key"])
        .filter("other.place < place AND other.context = context")
        .filter(F.levenshtein("core", "other.core", max_edits) >= 0)
        .select("place")
    )
