"""PII pseudonymization with surrogates that are consistent and unique across a whole corpus."""

from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode_outer,
    lit,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tarmac.joins import broadcast_if_small
from tarmac.llm.entities import Mention, find_mentions
from tarmac.llm.surrogates import format_like_mention, is_listed_name, propose_surrogate
from tarmac.llm.tasks import make_arrow_udf
from tarmac.runtime import materialize

_ENTITY_KEY_COLUMNS = ["kind", "value"]
_ENTITIES_SCHEMA = "array<struct<kind string, value string>>"
_REWRITTEN_SCHEMA = (
    "struct<text string, spans array<struct<kind string, start long, end long>>>"
)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text``, ``n_replaced`` and the surrogate ``spans``.

    Replaces names; phone, card, account and social security numbers; and email, IP and MAC
    addresses. For a given ``key``, which must stay secret, all mentions of an entity get the same
    surrogate, formatted to match each mention. No two entities share a surrogate, and no surrogate
    equals a real value in the corpus, except that listed given names are permuted among themselves.
    Spans are code point offsets into the rewritten text.

    Only ``doc_id`` and ``text`` are read. Each input row produces one output row, even if its id is
    null or duplicated. Texts are never truncated. Texts without PII, including null and empty ones,
    are returned unchanged. Empty input returns no rows.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    texts = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("row_key"))
    extract_udf = make_arrow_udf(
        partial(_extract_entities, _ddl_to_arrow_type(_ENTITIES_SCHEMA)),
        _ENTITIES_SCHEMA,
    )
    entities = materialize(
        texts.select("row_key", explode_outer(extract_udf("text")).alias("entity"))
        .where(col("entity").isNotNull())
        .select("row_key", "entity.*")
    )

    # Surrogates are derived from the key, so only the few retried entities need to be joined back.
    retried = materialize(
        assign_surrogates(entities, key).where("attempt > 0").drop("surrogate")
    )
    affected = materialize(
        entities.join(broadcast_if_small(retried), _ENTITY_KEY_COLUMNS)
    )
    retries_by_row = affected.groupBy("row_key").agg(
        collect_set(struct(*_ENTITY_KEY_COLUMNS, "attempt")).alias("attempts")
    )
    rewrite_udf = make_arrow_udf(
        partial(_rewrite_batch, key, _ddl_to_arrow_type(_REWRITTEN_SCHEMA)),
        _REWRITTEN_SCHEMA,
    )
    return (
        texts.join(
            broadcast_if_small(retries_by_row, affected.count()), "row_key", "left"
        )
        .select("doc_id", rewrite_udf("text", "attempts").alias("new"))
        .select(
            "doc_id", "new.text", size("new.spans").alias("n_replaced"), "new.spans"
        )
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return each distinct ``kind`` and ``value`` with its ``surrogate`` and successful ``attempt``.

    Surrogates are assigned in rounds. A candidate is rejected if it collides with a real value, a
    previously assigned surrogate, or the candidate of a smaller value. Entities whose candidate is
    rejected are retried in the next round.
    """
    propose_udf = make_arrow_udf(
        partial(_propose_surrogates, key), "struct<surrogate string, safe boolean>"
    )
    pending = materialize(entities.select(_ENTITY_KEY_COLUMNS).distinct())
    reserved = pending.select("kind", col("value").alias("surrogate"))
    assigned, attempt = None, 0
    while assigned is None or not pending.isEmpty():
        candidates = pending.withColumn("attempt", lit(attempt))
        candidates = candidates.withColumn(
            "wish", propose_udf("value", "kind", "attempt")
        )
        candidates = materialize(
            candidates.select(*_ENTITY_KEY_COLUMNS, "attempt", "wish.*")
        )
        available = candidates.join(
            reserved.hint("merge"), ["kind", "surrogate"], "left_anti"
        )
        accepted = materialize(
            available.unionByName(candidates.where("safe"))
            .groupBy("kind", "surrogate", "attempt")
            .agg(F.min("value").alias("value"))
        )
        assigned = accepted if assigned is None else assigned.union(accepted)
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        pending = materialize(
            pending.join(accepted.hint("merge"), _ENTITY_KEY_COLUMNS, "left_anti")
        )
        attempt += 1
    return assigned.select(*_ENTITY_KEY_COLUMNS, "surrogate", "attempt")


def _ddl_to_arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def _extract_entities(result_type: pa.DataType, texts: pa.Array) -> pa.Array:
    distinct_entities = [
        list({(m.kind, m.value) for m in mentions}) for mentions in find_mentions(texts)
    ]
    return pa.array(distinct_entities, result_type)


def _propose_surrogates(
    key: bytes, values: pa.Array, kinds: pa.Array, attempts: pa.Array
) -> pa.Array:
    rows = list(
        zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist(), strict=True)
    )
    surrogates = pa.array([propose_surrogate(key, *row) for row in rows], pa.string())
    is_listed = pa.array(
        [is_listed_name(kind, value) for kind, value, _ in rows], pa.bool_()
    )
    return pa.StructArray.from_arrays([surrogates, is_listed], ["surrogate", "safe"])


def _rewrite_batch(
    key: bytes, result_type: pa.DataType, texts: pa.Array, attempts: pa.Array
) -> pa.Array:
    rows = zip(
        texts.to_pylist(), find_mentions(texts), attempts.to_pylist(), strict=True
    )
    return pa.array([_rewrite_text(key, *row) for row in rows], result_type)


def _rewrite_text(
    key: bytes,
    text: str | None,
    mentions: list[Mention],
    retries: Iterable[dict] | None,
) -> tuple[str | None, list[tuple]]:
    if not mentions:
        return text, []
    attempts = {
        (retry["kind"], retry["value"]): retry["attempt"] for retry in retries or ()
    }
    pieces, spans, read_pos, write_pos = [], [], 0, 0
    for start, end, kind, value in mentions:
        surrogate = propose_surrogate(key, kind, value, attempts.get((kind, value), 0))
        surrogate = format_like_mention(text[start:end], kind, surrogate)
        pieces += [text[read_pos:start], surrogate]
        write_pos += start - read_pos + len(surrogate)
        spans.append((kind, write_pos - len(surrogate), write_pos))
        read_pos = end
    return "".join(pieces) + text[read_pos:], spans
