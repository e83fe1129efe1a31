"""Detect benchmark contamination with a prefix-filtered set-similarity join in the DataFrame API.

Each benchmark item is split into sliding windows of ten words by default. A window is the set of
its two-word shingles and their offsets. Any text that meets the containment threshold must contain
one of the window's rarest shingles, so only those are joined with the corpus. This keeps common
phrases from inflating the join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    sort_array,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.llm.tables import text_or_empty, get_document_texts
from millrace.llm.words import to_exact_fraction
from millrace.operators.joins import left_join_lookup, apply_bloom_filter, sparse_join
from millrace.operators.layout import evaluate_once, repartition_small_scan
from millrace.workspace import ScratchSpace, materialize

# A word is a run of ASCII alphanumerics and non-ASCII characters. Separators are listed one by one
# because Java's regex engine uses a lookup table for such a class but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Report, per document, how many words overlap benchmark windows and which items matched.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (a hash of the item
    ids, sorted as strings and comma-joined) and ``contaminated``. Words in overlapping occurrences
    are counted once. An item with a null id contributes hits but is not listed. A null text has no
    words. See ``find_benchmark_occurrences`` for the matching rules.
    """
    texts = get_document_texts(documents)
    by_position = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    hits = (
        _find_occurrences(
            texts, benchmark, window_words, to_exact_fraction(containment)
        )
        .withColumn("new_words", new_words)
        .groupBy("doc_id")
        .agg(
            F.sum("new_words").alias("n_hit"),
            sort_array(collect_set(col("item_id").cast("string"))).alias("items"),
        )
    )
    n_words = regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("n_words")
    word_counts = repartition_small_scan(texts).select("doc_id", n_words)
    return word_counts.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        zeroifnull(array_size("items")).cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def find_benchmark_occurrences(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``start`` and ``end`` for each benchmark window match.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an
    item, with ASCII letters lowercased. A shorter item yields one window, and an item without words
    yields none. A window matches a document span of the same length that contains at least the
    ``containment`` fraction of its shingles at the same offsets, so by default all its words in
    order. Word positions are zero-based and ``end`` is exclusive. Duplicate items count once.
    Document ids, duplicate rows and extra columns follow the package conventions.
    """
    return _find_occurrences(
        get_document_texts(documents),
        benchmark,
        window_words,
        to_exact_fraction(containment),
    )


def _find_occurrences(
    texts: DataFrame, benchmark: DataFrame, window_words: int, containment: Fraction
) -> DataFrame:
    with ScratchSpace(texts.sparkSession, "decontamination") as scratch:
        shingles = scratch.table(
            _build_window_shingles(benchmark, window_words, containment)
        )
        include_unigrams = not shingles.where(F.size("window") == 1).isEmpty()
        corpus = _build_corpus_shingles(
            repartition_small_scan(texts), window_words, include_unigrams
        )
        prefixes = scratch.table(_select_prefix_shingles(shingles, corpus, scratch))
        return materialize(
            _verify_candidates(sparse_join(corpus, prefixes, "shingle")), "occurrences"
        )


def _build_window_shingles(
    benchmark: DataFrame, window_words: int, containment: Fraction
) -> DataFrame:
    """Return each ``shingle`` and ``offset`` per ``window``; ``needs`` is the minimum overlap."""
    items = benchmark.select("item_id", _words(text_or_empty()).alias("words"))
    last_start = greatest(F.size("words") - window_words + 1, lit(1))
    windows = (
        items.withColumn("start", explode(sequence(lit(1), last_start)))
        .select("item_id", F.slice("words", "start", window_words).alias("window"))
        .where(F.size("window") > 0)
        .distinct()
    )
    size = greatest(F.size("window") - 1, lit(1))
    with_sizes = windows.withColumns(
        {
            "size": size,
            "needs": ceil(size * containment.numerator / containment.denominator),
        }
    )
    offsets = with_sizes.withColumn(
        "offset", explode(sequence(lit(0), col("size") - 1))
    )
    return offsets.withColumn("shingle", _shingle_at(col("window"), col("offset")))


def _build_corpus_shingles(
    texts: DataFrame, window_words: int, include_unigrams: bool
) -> DataFrame:
    """Return each corpus ``shingle``, its position and the context words a window could cover."""
    position, words = col("place"), col("words")
    # posexplode_outer prevents Catalyst from inferring a filter that would split each text again.
    exploded = texts.select("doc_id", _words(col("text")).alias("words")).select(
        "*", posexplode_outer(words).alias("place", "word")
    )
    shingle = _shingle_at(words, position)
    if include_unigrams:
        shingle = explode(array(shingle, xxhash64("word")))
    context_start = greatest(position - window_words + 1, lit(0))
    return exploded.select(
        "doc_id",
        shingle.alias("shingle"),
        position,
        F.size(words).alias("n_words"),
        context_start.alias("context_start"),
        F.slice(words, context_start + 1, 2 * window_words - 1).alias("context"),
    )


def _select_prefix_shingles(
    shingles: DataFrame, corpus: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Select each window's prefix: its ``size - needs + 1`` rarest shingles.

    Shingles are ranked by corpus frequency. Those that never occur cannot match and are dropped.
    """
    candidates = apply_bloom_filter(corpus.select("shingle"), shingles, "shingle")
    counts = candidates.groupBy("shingle").count()
    by_frequency = Window.partitionBy("item_id", "window").orderBy(
        zeroifnull("count"), "offset"
    )
    ranked = left_join_lookup(shingles, scratch.table(counts), "shingle").withColumn(
        "rank", row_number().over(by_frequency)
    )
    in_prefix = col("rank") <= col("size") - col("needs") + 1
    return ranked.where(in_prefix & col("count").isNotNull()).drop("rank", "count")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window fits in the document and meets the containment threshold."""
    length = F.size("window")
    start = col("place") - col("offset")
    in_bounds = candidates.withColumns({"start": start, "end": start + length}).where(
        (col("n_words") >= length)
        & (col("start") >= 0)
        & (col("end") <= col("n_words"))
    )
    span = F.slice("context", col("start") - col("context_start") + 1, length)

    def matches_at(offset: Column) -> Column:
        return get(span, offset).eqNullSafe(get("window", offset))

    offsets = sequence(lit(0), col("size") - 1)
    overlap = F.size(
        F.filter(offsets, lambda offset: matches_at(offset) & matches_at(offset + 1))
    )
    verified = evaluate_once(in_bounds, shared=overlap).where(
        col("shared") >= col("needs")
    )
    return verified.select("doc_id", "item_id", "start", "end").distinct()


def _words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is used
    only on pure ASCII text.
    """
    is_ascii = octet_length(text) == F.length(text)
    lowered = when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _shingle_at(words: Column, position: Column) -> Column:
    """Hash the bigram starting at ``position``. The last word is hashed on its own."""
    return xxhash64(get(words, position), get(words, position + 1))
