"""Remove duplicate and near-duplicate lines using an exact set-similarity join.

Lines with identical word sets are reduced to their first occurrence, and clusters of near
duplicates are deduplicated internally. A prefix-filter join then finds all remaining candidate
pairs, which are verified against their actual word sets.

The default implementation uses only DataFrame expressions. ``use_numpy`` runs the two expensive
steps in Python workers, which gives the same result with much less CPU time.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    inline,
    lit,
    min_by,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tarmac.joins import broadcast_if_small
from tarmac.llm import line_join, line_join_numpy
from tarmac.llm.expressions import threshold_to_fraction, indices, let
from tarmac.llm.groups import hash_bucket
from tarmac.llm.line_join import (
    EARLIER_POSITION_COLUMNS,
    POSITION_COLUMNS,
    WORDS_PER_EXTRA_MATCH,
    JoinSide,
    passes_candidate_filters,
    precedes,
    prefix_length,
    meets_threshold,
    split_words,
)
from tarmac.runtime import materialize

FREQUENCY_SLOTS = 1 << 20

_MAX_CLUSTER_MARKERS = 200_000
_LINES_PER_SAMPLE = 16
_SAMPLES_PER_BUCKET = 64
_MIN_THRESHOLD = Fraction(1, 1 << 30)


def deduplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    rarity_slots: int = FREQUENCY_SLOTS,
    use_numpy: bool = False,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed_lines``.

    Lines are split on ``\\n`` and numbered from 0. A line's word set contains its distinct
    lower-cased words, split on ASCII whitespace. A line is removed if its Jaccard similarity with
    any earlier line (ordered by ``doc_id``, then line number) is at least ``threshold``, even if
    that earlier line is also removed. ``rarity_slots``, a power of two, sets the size of the word
    frequency table and only affects performance.

    Only ``doc_id`` and ``text`` are read, and each input row produces one output row. Blank lines
    are kept. A null text stays null and has no lines. Rows with a null id are left unchanged and
    excluded from matching. Rows that share an id are treated as copies of one document. Empty input
    produces an empty result.
    """
    decisions = _with_dedup_decisions(
        docs.select("doc_id", "text"), threshold, rarity_slots, use_numpy
    )
    return decisions.select(
        "doc_id",
        _build_deduplicated_text().alias("text"),
        size("numbers").alias("n_lines"),
        size("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def drop_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    rarity_slots: int = FREQUENCY_SLOTS,
    use_numpy: bool = False,
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`deduplicate_lines`, preserving all other columns.

    A document is dropped if it had words and deduplication removes all of them.
    """
    decisions = _with_dedup_decisions(docs, threshold, rarity_slots, use_numpy)
    is_emptied = (
        col("doc_id").isNotNull() & col("kept").isNull() & _has_words(col("row.text"))
    )
    updated_row = col("row").withField("text", _build_deduplicated_text())
    return (
        decisions.filter(~is_emptied.eqNullSafe(True))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _with_dedup_decisions(
    docs: DataFrame, threshold: float, rarity_slots: int, use_numpy: bool
) -> DataFrame:
    """Return each ``row`` with its ``lines``, line ``numbers``, ``kept`` and ``removed_lines``."""
    texts = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
    min_jaccard = threshold_to_fraction(threshold) or _MIN_THRESHOLD
    retained_lines = _find_retained_lines(texts, min_jaccard, rarity_slots, use_numpy)
    retained_by_doc = materialize(
        retained_lines.groupBy("doc_id").agg(collect_list("line_no").alias("kept"))
    )
    packed_docs = docs.select("doc_id", struct("*").alias("row"))
    not_retained = array_except("numbers", coalesce("kept", array()))
    removed_lines = F.filter(
        not_retained, lambda n: col("doc_id").isNotNull() & _has_words(get("lines", n))
    )
    return (
        packed_docs.join(retained_by_doc.hint("merge"), "doc_id", "left")
        .withColumn("lines", split("row.text", "\n"))
        .withColumn("numbers", coalesce(indices(array_size("lines")), array()))
        .withColumn("removed_lines", removed_lines)
    )


def _build_deduplicated_text() -> Column:
    retained_lines = transform(
        array_except("numbers", "removed_lines"), lambda n: get("lines", n)
    )
    return when(size("removed_lines") > 0, array_join(retained_lines, "\n")).otherwise(
        col("row.text")
    )


def _find_retained_lines(
    texts: DataFrame, min_jaccard: Fraction, n_slots: int, use_numpy: bool
) -> DataFrame:
    """Return the positions of non-blank lines that match no earlier line."""
    backend = line_join_numpy if use_numpy else line_join
    prefix_fraction = 1 - min_jaccard + min_jaccard / WORDS_PER_EXTRA_MATCH
    lines = materialize(backend.summaries(texts, prefix_fraction, n_slots))
    cluster_duplicates = _find_duplicates_within_clusters(lines, texts, min_jaccard)

    matches = backend.prefix_matches(
        _with_prefixes(lines, cluster_duplicates, min_jaccard), min_jaccard
    )
    candidates = (
        matches.groupBy(matches.columns).count().filter(col("count") > col("extra"))
    )
    join_duplicates = _verify_candidates(
        candidates.select(*POSITION_COLUMNS, *EARLIER_POSITION_COLUMNS),
        texts,
        min_jaccard,
    )
    remaining = lines.select(POSITION_COLUMNS).join(
        broadcast_if_small(cluster_duplicates), POSITION_COLUMNS, "left_anti"
    )
    return remaining.join(
        broadcast_if_small(join_duplicates), POSITION_COLUMNS, "left_anti"
    )


def _has_words(text: Column) -> Column:
    return text.rlike(r"\S")


def _word_set(line_column: str) -> Column:
    return array_distinct(split_words(line_column))


def _meets_jaccard_threshold(
    left_words: Column, right_words: Column, min_jaccard: Fraction
) -> Column:
    n_shared = size(array_intersect(left_words, right_words))
    return meets_threshold(
        n_shared, size(left_words) + size(right_words), min_jaccard / (1 + min_jaccard)
    )


def _find_duplicates_within_clusters(
    lines: DataFrame, texts: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the positions of lines that match an earlier line in the same near-duplicate cluster.

    One match is enough to remove a line, so the semi join stops at the first, and the lines it
    finds can skip the probe side of the prefix join. This keeps the cost linear for large clusters.
    It is only an optimization: the prefix join finds any duplicates missed here.

    A cluster (``crowd``) is identified by a marker (``mark``): two rare words of adjacent rank that
    recur in a sample of the lines. Each cluster is split into buckets of about a thousand lines.
    """
    rank = col("rank")
    position = struct(*POSITION_COLUMNS)
    line_markers = lines.withColumn(
        "rank", explode(indices(size("rarest") - 1))
    ).withColumn("mark", xxhash64(get("rarest", rank), get("rarest", rank + 1)))
    sample_counts = (
        line_markers.filter(F.hash(position) % _LINES_PER_SAMPLE == 0)
        .groupBy("mark")
        .count()
    )
    frequent_markers = (
        sample_counts.filter(col("count") > 1)
        .orderBy(desc("count"))
        .limit(_MAX_CLUSTER_MARKERS)
    )
    bucket = hash_bucket(position, ceil(col("count") / _SAMPLES_PER_BUCKET))
    members = materialize(
        line_markers.join(broadcast(frequent_markers), "mark")
        .groupBy(lines.drop("rarest").columns)
        .agg(min_by(xxhash64("mark", bucket), "rank").alias("crowd"))
    )

    members_with_text = members.join(_fetch_lines(members, texts), POSITION_COLUMNS)
    word_sets = members_with_text.withColumn("words", _word_set("line")).drop("line")
    later = JoinSide("later")
    earlier = JoinSide("earlier")
    duplicates = word_sets.alias("later").join(
        word_sets.alias("earlier").hint("merge"),
        (later["crowd"] == earlier["crowd"])
        & precedes(earlier, later)
        & passes_candidate_filters(later, earlier, min_jaccard)
        & _meets_jaccard_threshold(later["words"], earlier["words"], min_jaccard),
        "left_semi",
    )
    return materialize(duplicates.select(POSITION_COLUMNS))


def _with_prefixes(
    lines: DataFrame, known_duplicates: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Add a known-duplicate flag (``goes``), the ``prefix`` and its indexed length (``n_indexed``).

    The smaller line of a pair only needs to index a shorter prefix. Known duplicates do not probe,
    so they index the full prefix to remain matchable by later lines of any size.
    """
    duplicate_flags = broadcast_if_small(known_duplicates.withColumn("goes", lit(True)))
    full_length, short_length = (
        prefix_length(col("size"), overlap)
        for overlap in (min_jaccard, 2 * min_jaccard / (1 + min_jaccard))
    )
    return (
        lines.join(duplicate_flags, POSITION_COLUMNS, "left")
        .fillna(False, "goes")
        .withColumn("prefix", F.slice("rarest", 1, full_length))
        .withColumn("n_indexed", when(col("goes"), full_length).otherwise(short_length))
        .drop("rarest")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the later position of each pair whose exact Jaccard similarity meets the threshold."""
    pairs = materialize(candidates)
    positions = materialize(
        pairs.select(POSITION_COLUMNS)
        .union(pairs.select(EARLIER_POSITION_COLUMNS))
        .distinct()
    )
    lines = _fetch_lines(positions, texts).hint("merge")
    pairs_with_text = pairs.join(lines, POSITION_COLUMNS).join(
        lines.toDF(*EARLIER_POSITION_COLUMNS, "earlier_line"), EARLIER_POSITION_COLUMNS
    )
    word_sets = array(_word_set("line"), _word_set("earlier_line"))
    is_match = let(
        word_sets, lambda pair: _meets_jaccard_threshold(pair[0], pair[1], min_jaccard)
    )
    return materialize(
        pairs_with_text.filter(is_match).select(POSITION_COLUMNS).distinct()
    )


def _fetch_lines(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``line`` text at each position. ``positions`` must be distinct."""
    line_numbers = positions.groupBy("doc_id").agg(
        collect_list("line_no").alias("numbers")
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers", lambda n: struct(n.alias("line_no"), get(lines, n).alias("line"))
        )

    matched_docs = texts.join(
        broadcast_if_small(line_numbers, positions.count()), "doc_id"
    )
    fetched_lines = matched_docs.select(
        "doc_id", inline(let(split("text", "\n"), select_lines))
    )
    return materialize(fetched_lines.distinct())
