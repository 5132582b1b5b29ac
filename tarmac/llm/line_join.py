"""DataFrame implementation of the two expensive steps of the line similarity join.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With
words ordered by ascending frequency, two similar lines must share a word in their prefixes (prefix
filter), have similar sizes (length filter) and have enough words left after the shared word
(positional filter). A parity bitmap of each line also gives a lower bound on their symmetric
difference. None of these filters produces false negatives.

A word's frequency is approximated by the count of its hash slot over all distinct word sets. Slot
collisions overestimate frequency, and rare 32-bit token collisions make different words compare
equal. This affects performance but not recall: the filters are valid under any consistent ordering,
and every word still has its own entry in the token array.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

POSITION_COLUMNS = ["doc_id", "line_no"]
EARLIER_POSITION_COLUMNS = ["earlier_doc_id", "earlier_line_no"]
EXTRA_PREFIX_WORDS = 3
SECOND_BITMAP_WORD_THRESHOLD = 72
WORDS_PER_EXTRA_MATCH = 64

_BLOCK_BITS = 4


class JoinSide:
    """Column accessor for one aliased side of a self-join."""

    def __init__(self, alias: str):
        self._alias = alias

    def __getitem__(self, name: str) -> Column:
        return col(f"{self._alias}.{name}")


def split_words(line_column: str) -> Column:
    return array_remove(_split_on_whitespace(line_column), "")


def _split_on_whitespace(line_column: str) -> Column:
    return split(lower(line_column), r"\s")


def deduplicate_word_sets(lines: DataFrame, size: Column) -> DataFrame:
    """Keep the first occurrence of lines that differ only in position.

    Later occurrences are always removed, so they need not enter the join. Lines with a ``size`` of
    zero are dropped.
    """
    first_position = F.min(when(size > 0, struct(*POSITION_COLUMNS))).alias("position")
    key_columns = lines.drop(*POSITION_COLUMNS).columns
    deduplicated = (
        lines.groupBy(key_columns)
        .agg(first_position)
        .filter(col("position").isNotNull())
    )
    return deduplicated.select("position.*", *key_columns)


def summaries(texts: DataFrame, prefix_fraction: Fraction, n_slots: int) -> DataFrame:
    """Compute the filter inputs for the first line with each distinct word set.

    Returns the line's position, the ``size`` of its word set, the tokens of its ``rarest`` words
    (``prefix_fraction`` of the set plus a few extra), and two parity bitmaps, one over all tokens
    and one over about half of them.

    Texts are tokenized only once, because counting and ranking reuse the same word set shuffle.
    """
    word_sets = _hash_word_sets(texts)
    slot_bits = max((n_slots - 1).bit_length(), _BLOCK_BITS)

    def to_token(word_hash: Column) -> Column:
        mask = get("masks", _slot(word_hash, slot_bits))
        return word_hash.bitwiseXOR(coalesce(mask, lit(0)))

    ranked = word_sets.withColumn(
        "masks", _build_frequency_rank_masks(word_sets, slot_bits)
    ).select(
        *POSITION_COLUMNS, sort_array(transform("hashes", to_token)).alias("tokens")
    )
    tokens, size = col("tokens"), F.size("tokens")
    rarest = F.slice(
        tokens, 1, ceil(size * float(prefix_fraction)).cast("int") + EXTRA_PREFIX_WORDS
    )
    odd_tokens = F.filter(tokens, lambda t: t.bitwiseAND(64) == 64)
    return ranked.select(
        *POSITION_COLUMNS,
        size.alias("size"),
        rarest.alias("rarest"),
        _parity_bitmap(tokens).alias("bitmap"),
        when(size >= SECOND_BITMAP_WORD_THRESHOLD, _parity_bitmap(odd_tokens)).alias(
            "odd_bitmap"
        ),
    )


def prefix_matches(lines: DataFrame, share: Fraction) -> DataFrame:
    """Return one row per prefix token shared by a pair of lines that passes all filters.

    Each row has both positions and the number of ``extra`` matches the pair requires. ``share`` is
    the Jaccard threshold.

    Each line indexes the first ``n_indexed`` tokens of its ``prefix``, and probes with the full
    prefix unless it is a known duplicate (``goes``). The join key combines the token with the
    probe's size class, so lines of very different sizes are never compared.
    """

    def build_postings(
        df: DataFrame, tokens: Column, size_class: Column, alias: str
    ) -> DataFrame:
        entries = df.select("*", posexplode(tokens).alias("rank", "token"))
        keyed = entries.withColumn("class", size_class).withColumn(
            "key", F.hash("token", "class")
        )
        return keyed.drop("prefix", "n_indexed", "token", "class").alias(alias)

    probe_lines = lines.filter(~col("goes"))
    indexed_tokens = F.slice("prefix", 1, col("n_indexed"))
    probes = build_postings(
        probe_lines.drop("goes"), col("prefix"), _size_class(col("size")), "probe"
    )
    index = build_postings(
        lines, indexed_tokens, explode(_compatible_size_classes(share)), "entry"
    )

    probe = JoinSide("probe")
    entry = JoinSide("entry")
    entry_is_earlier = precedes(entry, probe)
    entry_is_smaller = (entry["size"] < probe["size"]) | (
        (entry["size"] == probe["size"]) & entry_is_earlier
    )
    extra_matches = _extra_required_matches(least(probe["size"], entry["size"]), share)
    remaining_words = least(
        probe["size"] - probe["rank"], entry["size"] - entry["rank"]
    )
    matches = probes.join(
        index.hint("merge"),
        (probe["key"] == entry["key"])
        & passes_candidate_filters(probe, entry, share)
        & meets_threshold(
            remaining_words + extra_matches,
            probe["size"] + entry["size"],
            share / (1 + share),
        )
        & when(entry["goes"], entry_is_earlier).otherwise(entry_is_smaller),
    )
    later = [
        when(entry_is_earlier, probe[c]).otherwise(entry[c]) for c in POSITION_COLUMNS
    ]
    earlier = [
        when(entry_is_earlier, entry[c]).otherwise(probe[c]) for c in POSITION_COLUMNS
    ]
    return matches.select(*later, *earlier, extra_matches).toDF(
        *POSITION_COLUMNS, *EARLIER_POSITION_COLUMNS, "extra"
    )


def _size_class(size: Column) -> Column:
    return floor(log2(size))


def _compatible_size_classes(share: Fraction) -> Column:
    """Return the probe size classes that can pass an entry's length and positional filters."""
    size = col("size")
    max_overlap = least(size, size - col("rank") + _extra_required_matches(size, share))
    min_size = when(col("goes"), size - _floor_multiply(size, 1 - share)).otherwise(
        size
    )
    max_size = greatest(min_size, _floor_multiply(max_overlap, 1 + 1 / share) - size)
    return sequence(_size_class(min_size), _size_class(max_size))


def prefix_length(size: Column, min_overlap: Fraction) -> Column:
    """Return the prefix length that guarantees a match if ``min_overlap`` of words are shared."""
    max_unshared = _floor_multiply(size, 1 - min_overlap)
    return (max_unshared + 1 + _extra_required_matches(size, min_overlap)).cast("int")


def _extra_required_matches(size: Column, min_overlap: Fraction) -> Column:
    """Return the number of additional prefix matches required for a line of this size.

    The bitmap filter is weak for long lines, so they use a longer prefix and must match
    correspondingly more tokens.
    """
    return _floor_multiply(size, min_overlap / WORDS_PER_EXTRA_MATCH)


def _floor_multiply(count: Column, share: Fraction) -> Column:
    scaled = count.cast("long") * share.numerator
    return call_function("div", scaled, lit(share.denominator))


def meets_threshold(part: Column, whole: Column, share: Fraction) -> Column:
    return part.cast("long") * share.denominator >= whole.cast("long") * share.numerator


def passes_candidate_filters(
    left: JoinSide, right: JoinSide, share: Fraction
) -> Column:
    """Check the bitmap and length filters, starting with a cheap bound implied by the two."""
    bitmap_diff = left["bitmap"].bitwiseXOR(right["bitmap"])
    odd_diff = coalesce(left["odd_bitmap"].bitwiseXOR(right["odd_bitmap"]), lit(0))
    even_diff = bitmap_diff.bitwiseXOR(odd_diff)
    total_size = left["size"] + right["size"]
    min_unshared = bit_count(odd_diff) + bit_count(even_diff)
    return (
        (bit_count(bitmap_diff) < left["size"] * float(1 / share - 1) + 0.5)
        & meets_threshold(
            total_size - min_unshared, total_size, 2 * share / (1 + share)
        )
        & meets_threshold(left["size"], right["size"], share)
        & meets_threshold(right["size"], left["size"], share)
    )


def precedes(left: JoinSide, right: JoinSide) -> Column:
    same_doc = left["doc_id"] == right["doc_id"]
    return (left["doc_id"] < right["doc_id"]) | (
        same_doc & (left["line_no"] < right["line_no"])
    )


def _hash_word_sets(texts: DataFrame) -> DataFrame:
    """Return the first position of each distinct word set and the 32-bit ``hashes`` of its words.

    Words and sets are deduplicated on 64-bit hashes, so 32-bit collisions do not merge them.
    """
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    raw_hashes = array_distinct(
        transform(_split_on_whitespace("line"), lambda word: xxhash64(word))
    )
    word_hashes = sort_array(array_remove(raw_hashes, xxhash64(lit(""))))
    hashed_lines = lines.select(*POSITION_COLUMNS, word_hashes.alias("words")).select(
        *POSITION_COLUMNS,
        xxhash64("words").alias("fingerprint"),
        transform("words", lambda word_hash: F.hash(word_hash)).alias("hashes"),
    )
    return deduplicate_word_sets(hashed_lines, F.size("hashes"))


def _slot(word_hash: Column, slot_bits: int) -> Column:
    return shiftrightunsigned(word_hash, 32 - slot_bits)


def _count_words_by_slot(word_sets: DataFrame, slot_bits: int) -> DataFrame:
    """Return every ``slot`` with the ``count`` of words that hash to it.

    Adjacent slots are aggregated in one row, so each task has far fewer keys to look up and
    shuffle.
    """
    block_size = 1 << _BLOCK_BITS
    offset = col("slot").bitwiseAND(block_size - 1)
    # A plain explode would push a filter below the shuffle and prevent exchange reuse.
    block_counts = (
        word_sets.select(explode_outer("hashes").alias("hash"))
        .select(_slot(col("hash"), slot_bits).alias("slot"))
        .groupBy(shiftright("slot", _BLOCK_BITS).cast("long").alias("block"))
        .agg(
            array([F.count(when(offset == i, 1)) for i in range(block_size)]).alias(
                "counts"
            )
        )
    )
    all_blocks = word_sets.sparkSession.range((1 << slot_bits) // block_size).toDF(
        "block"
    )
    counts = coalesce("counts", array_repeat(lit(0), block_size))
    return (
        all_blocks.join(block_counts.hint("merge"), "block", "left")
        .select("block", posexplode(counts).alias("place", "count"))
        .select((col("block") * block_size + col("place")).alias("slot"), "count")
    )


def _build_frequency_rank_masks(word_sets: DataFrame, slot_bits: int) -> Column:
    """Build per-slot XOR masks that replace a hash's high bits with its slot's frequency rank."""
    counts = _count_words_by_slot(word_sets, slot_bits)
    n_slots = 1 << slot_bits
    by_count = sort_array(collect_list(col("count") * n_slots + col("slot")))
    by_slot = sort_array(
        transform(by_count, lambda entry, rank: entry % n_slots * n_slots + rank)
    )

    def build_mask(entry: Column, slot: Column) -> Column:
        signed_rank = (entry % n_slots - n_slots // 2).cast("int")
        return shiftleft(signed_rank.bitwiseXOR(slot), 32 - slot_bits)

    return counts.agg(transform(by_slot, build_mask).alias("table")).scalar()


def _parity_bitmap(tokens: Column) -> Column:
    """Build a 64-bit bitmap in which each token toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of differing tokens.
    """
    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    return aggregate(
        tokens, zero, lambda acc, t: acc.bitwiseXOR(call_function("shiftleft", one, t))
    )
