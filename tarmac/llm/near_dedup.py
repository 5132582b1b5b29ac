"""Near-duplicate document clustering using MinHash LSH and connected components.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. The rest are hashed into one bucket per band, and each is compared with its bucket's leader (the
   smallest id). This connects a cluster of duplicates of any size with one comparison per member.
3. If a bucket still contains several components, their members are compared pairwise so that no
   link is missed. Pairs within the bucket's largest component are skipped.

All comparisons run in tiles of bounded size, first on signatures and then on full shingle sets.
Within a tile, each probe (``is_host``) is compared with the candidates that have a higher group id
(``team``, which is a document id or a component id).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    max_by,
    struct,
    substring,
    when,
    xxhash64,
)

from tarmac.joins import broadcast_if_small
from tarmac.llm.components import connected_components
from tarmac.llm.expressions import indices
from tarmac.llm.groups import hash_bucket, with_group_minimum
from tarmac.llm.minhash import LINKS_SCHEMA, SCREENED_SCHEMA, SKETCH_SCHEMA, MinHash
from tarmac.llm.tasks import make_arrow_udf, map_groups
from tarmac.runtime import materialize

TILE_SIZE = 512
_MAX_COMPONENT_ID = 2**63 - 1
_SKETCH_BATCH_BYTES = 512 << 10


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
    of distinct shingles, or by its whole word sequence if that is shorter than one shingle.
    Documents whose sets meet the Jaccard threshold are linked; ``component_id`` is the smallest id
    in the connected component, and that document is marked ``kept``.

    Only ``doc_id`` and ``text`` are read. A null or blank text has an empty set and no links. A row
    with a null id has no links and a null component, and is kept. Rows with the same id are treated
    as one document and share its result. Empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketch_udf = make_arrow_udf(minhash.sketch, SKETCH_SCHEMA, _SKETCH_BATCH_BYTES)
    sketches = materialize(
        texts.withColumn("sketch", sketch_udf("text")).select("doc_id", "sketch.*")
    )

    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    is_canonical = col("doc_id") == col("lowest")
    exact_groups = materialize(
        with_group_minimum(valid_sketches, "fingerprint", "doc_id")
        .withColumn("signature", when(is_canonical, col("signature")))
        .select("doc_id", "lowest", "n_shingles", "signature")
        .distinct()
    )
    unique_docs = exact_groups.filter(is_canonical).drop("lowest")
    roots = _cluster_unique_documents(texts, unique_docs, minhash, tile_size)

    duplicates = exact_groups.filter(~is_canonical).select(
        "doc_id", col("lowest").alias("node")
    )
    duplicate_roots = duplicates.join(roots.hint("merge"), "node", "left").select(
        "doc_id", coalesce("root", "node").alias("root")
    )
    all_roots = (
        duplicate_roots.union(roots).groupBy("doc_id").agg(F.min("root").alias("root"))
    )
    component_id = least("root", "doc_id")
    return sketches.join(all_roots.hint("merge"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` keeps, with all their columns."""
    dropped_ids = materialize(
        find_near_duplicates(docs, minhash).filter(~col("kept")).select("doc_id")
    )
    return docs.join(broadcast_if_small(dropped_ids), "doc_id", "left_anti").to(
        docs.schema
    )


def _cluster_unique_documents(
    texts: DataFrame, unique_docs: DataFrame, minhash: MinHash, tile_size: int
) -> DataFrame:
    """Return ``node`` and ``root`` for each unique document connected to one with a smaller id."""
    band_bytes = 4 * minhash.band_rows
    band_values = substring("signature", col("band") * band_bytes + 1, lit(band_bytes))
    banded = unique_docs.withColumn(
        "band", explode(indices(lit(minhash.bands)))
    ).select("doc_id", "band", xxhash64("band", band_values).alias("bucket"))
    members = materialize(with_group_minimum(banded, "bucket", "doc_id", min_size=2))
    non_leaders = members.filter(col("doc_id") != col("lowest"))

    leader_tiles = _build_leader_tiles(non_leaders, tile_size)
    roots = connected_components(
        _verify_links(leader_tiles, texts, unique_docs, minhash)
    )
    remaining_tiles = _build_remaining_tiles(non_leaders, roots, tile_size)
    new_links = materialize(_verify_links(remaining_tiles, texts, unique_docs, minhash))
    return connected_components(roots.union(new_links)) if new_links.count() else roots


def _build_leader_tiles(non_leaders: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles that each compare a bucket's leader with a subset of its other members."""
    pairs = non_leaders.groupBy("lowest", "doc_id").agg(
        F.max("group_size").alias("size")
    )
    n_parts = ceil(col("size") / tile_size)
    tile = xxhash64("lowest", n_parts, hash_bucket(col("doc_id"), n_parts)).alias(
        "tile"
    )
    members = [
        _build_tile_member(col(name), col(name), name == "lowest")
        for name in ("lowest", "doc_id")
    ]
    return pairs.select(tile, lit(0).alias("band"), inline(array(*members))).distinct()


def _build_remaining_tiles(
    non_leaders: DataFrame, roots: DataFrame, tile_size: int
) -> DataFrame:
    """Build tiles comparing non-leaders outside a bucket's largest component with all the others."""
    members = materialize(
        non_leaders.filter(col("group_size") > 2)
        .join(roots.toDF("doc_id", "root").hint("merge"), "doc_id", "left")
        .select("bucket", "band", "doc_id", coalesce("root", "doc_id").alias("root"))
    )
    multi_component_buckets = materialize(
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("root", "count").alias("largest"),
            ceil(F.sum("count") / tile_size).alias("guest_parts"),
            ceil((F.sum("count") - F.max("count")) / tile_size).alias("host_parts"),
        )
        .filter(col("host_parts") > 0)
    )
    rows = members.join(multi_component_buckets.hint("merge"), "bucket")
    doc_id = col("doc_id")
    in_largest = col("root") == col("largest")
    group_id = when(in_largest, _MAX_COMPONENT_ID).otherwise(col("root"))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.withColumn(f"{side}_part", hash_bucket(doc_id, col(f"{side}_parts")))
            .withColumn(
                f"{other_side}_part", explode(indices(col(f"{other_side}_parts")))
            )
            .select(
                xxhash64("bucket", "host_part", "guest_part").alias("tile"),
                "band",
                inline(array(_build_tile_member(doc_id, group_id, side == "host"))),
            )
        )

    return assign_tiles(rows.filter(~in_largest), "host", "guest").union(
        assign_tiles(rows, "guest", "host")
    )


def _build_tile_member(doc_id: Column, group_id: Column, is_probe: bool) -> Column:
    return struct(
        doc_id.alias("doc_id"), group_id.alias("team"), lit(is_probe).alias("is_host")
    )


def _verify_links(
    tiles: DataFrame, texts: DataFrame, unique_docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Filter candidate pairs by signature, then fetch only the texts needed to verify the rest."""
    with_signatures = tiles.join(unique_docs.hint("merge"), "doc_id")
    screened = materialize(
        map_groups(with_signatures, "tile", minhash.screen, SCREENED_SCHEMA)
    )
    screened_ids = materialize(screened.select("doc_id").distinct())
    screened_texts = texts.join(
        broadcast_if_small(screened_ids), "doc_id", "left_semi"
    ).distinct()
    return map_groups(
        screened.join(screened_texts.hint("merge"), "doc_id"),
        "tile",
        minhash.confirm,
        LINKS_SCHEMA,
    )
