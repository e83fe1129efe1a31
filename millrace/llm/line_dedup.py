"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line.

This is an exact set-similarity join with prefix filtering (Xiao et al., 2008). When each line's
words are sorted by ascending frequency, two similar lines must share a word in their prefixes.
Only the prefixes are shuffled, and texts are compared only for the few pairs that pass all filters.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.llm import prefix_join, tiles
from millrace.llm.batches import Columns, map_text_batches, to_numpy_columns
from millrace.llm.tables import deduplicate_by_key
from millrace.llm.words import (
    to_exact_fraction,
    build_shingle_sets,
    jaccard_match_matrix,
)
from millrace.operators.joins import balanced_join, broadcast_if_small, sparse_join
from millrace.operators.layout import evaluate_once
from millrace.workspace import ScratchSpace, materialize

_LINE_KEY_COLUMNS = ["doc_id", "line_no"]
_MATCH_SCHEMA = "doc_id bigint, line_no int"


def remove_repeated_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    limits: prefix_join.SearchLimits = prefix_join.SearchLimits(),
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_removed`` and ``kept`` per document.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. Each line is
    tokenized into a set of words by splitting on ASCII whitespace and lowercasing A to Z. A line is
    removed if its Jaccard similarity to any earlier line, removed or not, is at least
    ``threshold``. Blank lines are always retained.

    ``kept`` is false for a document that had words and has none left. A null text stays null and
    has no lines. ``limits`` affect only performance, never the result. Ids, duplicate rows and
    other columns follow the package conventions.
    """
    cleaned = _deduplicate_lines(documents.select("doc_id", "text"), threshold, limits)
    return cleaned.select("doc_id", "text", "n_lines", "n_removed", "kept")


def apply_line_dedup(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the documents kept by ``remove_repeated_lines``, with all columns and updated text.

    If an ``n_chars`` column exists, it is recomputed for the texts that changed.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        length = when(col("n_removed") > 0, F.length("text"))
        new_n_chars = length.cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(new_n_chars, "row.n_chars"))
    cleaned = _deduplicate_lines(
        documents, threshold, prefix_join.SearchLimits()
    ).where("kept")
    return cleaned.select(row.alias("row")).select("row.*")


def _deduplicate_lines(
    documents: DataFrame, threshold: float, limits: prefix_join.SearchLimits
) -> DataFrame:
    # The text has its own column, so clear it in the struct to avoid shuffling it twice.
    row = struct("*").withField("text", lit("")).alias("row")
    unique_documents = deduplicate_by_key(documents).select(
        col("doc_id").cast("bigint"), col("text").cast("string"), row
    )
    with ScratchSpace(unique_documents.sparkSession, "lines") as scratch:
        lines = scratch.table(
            _drop_exact_duplicate_lines(unique_documents.drop("row"), scratch),
            compression="zstd",
        )
        matched = _find_near_duplicate_lines(
            lines, to_exact_fraction(threshold), limits, scratch
        )
        retained_lines = lines.select(_LINE_KEY_COLUMNS).join(
            broadcast_if_small(matched), _LINE_KEY_COLUMNS, "left_anti"
        )
        retained_line_nos = materialize(
            _collect_line_numbers(retained_lines), "staying-lines"
        )
    return _rebuild_texts(
        unique_documents.join(broadcast_if_small(retained_line_nos), "doc_id", "left")
    )


def _drop_exact_duplicate_lines(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Keep the first occurrence of each non-blank line. Duplicates are combined map-side by hash."""
    lines = texts.select("doc_id", posexplode(_split_lines()).alias("line_no", "line"))
    first_occurrences = (
        lines.where(_has_word(col("line")))
        .groupBy(xxhash64("line"), xxhash64(lit(1), "line"))
        .agg(F.min(struct(*_LINE_KEY_COLUMNS)).alias("first"))
    )
    retained_line_nos = scratch.table(
        _collect_line_numbers(first_occurrences.select("first.*"))
    )
    with_lines = evaluate_once(
        texts.join(broadcast_if_small(retained_line_nos), "doc_id"),
        lines=_split_lines(),
    )
    exploded = with_lines.withColumn("line_no", explode("line_nos"))
    return exploded.select(*_LINE_KEY_COLUMNS, get("lines", "line_no").alias("text"))


def _find_near_duplicate_lines(
    lines: DataFrame,
    threshold: Fraction,
    limits: prefix_join.SearchLimits,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the keys of lines that are near duplicates of an earlier line.

    One match is enough, so in a large group of near duplicates each line is first checked only
    against its best candidate. The few unresolved lines are then compared with the other lines
    that contain the shared word.
    """
    pairs, candidate_groups = prefix_join.find_candidates(
        lines, threshold, limits, scratch
    )
    matched = scratch.table(_verify_pairs(pairs, lines, threshold))
    if candidate_groups.isEmpty():
        return matched
    group_matches = _verify_candidate_groups(
        candidate_groups, matched, lines, threshold, limits.tile_rows, scratch
    )
    return matched.union(scratch.table(group_matches))


def _verify_pairs(pairs: DataFrame, lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the later line of each pair that meets ``threshold``. One scan fetches both texts."""
    line_keys = array(
        _line_key(*_LINE_KEY_COLUMNS), _line_key("earlier_doc_id", "earlier_line_no")
    )
    with_text = _join_line_text(pairs.withColumn("line", explode(line_keys)), lines)
    texts = col("texts")
    pair_texts = with_text.groupBy(pairs.columns).agg(
        collect_list("text").alias("texts")
    )
    text_cols = (
        texts[0].alias("own"),
        texts[1].alias("other"),
        array_join(texts, " ").alias("text"),
    )
    compare = partial(_filter_similar_pairs, threshold)
    return map_text_batches(
        pair_texts.select(*_LINE_KEY_COLUMNS, *text_cols), compare, _MATCH_SCHEMA
    ).distinct()


def _join_line_text(line_refs: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace the ``line`` join key with its ``text``. Keys may be skewed towards one early line."""
    keyed = lines.select(_line_key(*_LINE_KEY_COLUMNS).alias("line"), "text")
    return sparse_join(keyed, line_refs, "line").drop("line")


def _line_key(doc_id_col: str, line_no_col: str) -> Column:
    return concat_ws(":", doc_id_col, line_no_col)


def _filter_similar_pairs(threshold: Fraction, pairs: pa.RecordBatch) -> Columns:
    left_sizes, right_sizes, union_sizes = (
        build_shingle_sets(pairs[name], 1).sizes for name in ("own", "other", "text")
    )
    is_similar = (
        left_sizes + right_sizes - union_sizes
    ) * threshold.denominator >= union_sizes * threshold.numerator
    return {name: pairs[name].filter(is_similar) for name in _LINE_KEY_COLUMNS}


def _verify_candidate_groups(
    candidate_groups: DataFrame,
    matched: DataFrame,
    lines: DataFrame,
    threshold: Fraction,
    tile_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compare each unresolved line with all earlier lines in its candidate groups."""
    match_flags = broadcast_if_small(matched.withColumn("is_matched", lit(True)))
    is_probe = col("in_doubt") & col("is_matched").isNull()
    members = candidate_groups.join(match_flags, _LINE_KEY_COLUMNS, "left").select(
        col("word").alias("group"), *_LINE_KEY_COLUMNS, is_probe.alias("is_probe")
    )
    last_probes = (
        members.where("is_probe").groupBy("group").agg(F.max("doc_id").alias("last"))
    )
    candidates = balanced_join(members, scratch.table(last_probes), "group").where(
        "doc_id <= last"
    )
    line_refs = scratch.table(candidates.drop("last")).withColumn(
        "line", _line_key(*_LINE_KEY_COLUMNS)
    )
    tiling_cols = {
        "draw": xxhash64(*_LINE_KEY_COLUMNS),
        "load": tiles.text_row_weight(tile_rows),
    }
    tile_input = scratch.table(
        _join_line_text(line_refs, lines).withColumns(tiling_cols)
    )
    compare = partial(_find_tile_matches, threshold)
    return tiles.compare_in_tiles(
        tile_input, compare, _MATCH_SCHEMA, scratch
    ).distinct()


def _find_tile_matches(threshold: Fraction, tile: pa.RecordBatch) -> Columns:
    doc_ids, line_nos, is_probe, is_target = to_numpy_columns(
        tile, *_LINE_KEY_COLUMNS, "is_probe", "is_target"
    )
    ranks = np.argsort(np.lexsort([line_nos, doc_ids]))
    is_similar = jaccard_match_matrix(
        build_shingle_sets(tile["text"], 1), is_probe, is_target, threshold
    )
    is_matched = (is_similar & np.greater.outer(ranks[is_probe], ranks[is_target])).any(
        axis=1
    )
    return {
        "doc_id": doc_ids[is_probe][is_matched],
        "line_no": line_nos[is_probe][is_matched],
    }


def _rebuild_texts(documents: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines listed in ``line_nos``."""
    lines = col("lines")
    retained_line_nos = coalesce("line_nos", array().cast("array<int>"))
    blank_line_nos = array_compact(
        transform(lines, lambda line, line_no: when(~_has_word(line), line_no))
    )
    documents = evaluate_once(documents, lines=_split_lines())
    documents = evaluate_once(
        documents, staying=sort_array(concat(retained_line_nos, blank_line_nos))
    )
    n_removed = zeroifnull(array_size(lines) - array_size("staying")).cast("bigint")
    return documents.withColumns(
        {
            "text": array_join(
                transform("staying", lambda line_no: lines[line_no]), "\n"
            ),
            "n_lines": zeroifnull(array_size(lines)).cast("bigint"),
            "n_removed": n_removed,
            "kept": col("line_nos").isNotNull() | (n_removed == 0),
        }
    )


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("doc_id").agg(collect_list("line_no").alias("line_nos"))


def _split_lines() -> Column:
    return split("text", "\n")


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")
