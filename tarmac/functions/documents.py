"""Strict parsing of JSON documents stored in string columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    get,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tarmac.schemas import BOOLEAN, STRING, make_struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_json_document(
    df: DataFrame, text_column: str, schema: StructType
) -> DataFrame:
    """Replace ``text_column`` with a ``document`` struct parsed from its JSON using ``schema``.

    The document is null unless the entire string is a single valid JSON object. Within a valid
    object, a value that does not match the schema becomes null without affecting other values.
    """
    # Spark stops parsing after the first complete value and ignores trailing text. Wrap the input
    # in an array ending with a sentinel, so trailing text breaks the syntax or shifts the sentinel.
    envelope = concat(lit('{"items":['), col(text_column), lit(',{"closed":true}]}'))
    items_type = ArrayType(StructType([*schema, *make_struct(closed=BOOLEAN)]))
    fast_parse = from_json(
        envelope, make_struct(items=items_type, misfit=STRING), _STRICT_JSON_OPTIONS
    )
    # from_json nulls an entire array if one element is malformed. The variant cast does not, but
    # it is slower, so use it only as a fallback for corrupt records.
    fallback_parse = try_variant_get(
        try_parse_json(envelope), "$.items", items_type.simpleString()
    )
    parsed = col("document")
    parsed_items = when(parsed["misfit"].isNull(), parsed["items"]).otherwise(
        fallback_parse
    )
    is_single_object = (array_size(parsed) == 2) & get(parsed, 1)["closed"]
    return (
        df.withColumn("document", fast_parse)
        .withColumn("document", parsed_items)
        .withColumn(
            "document", when(is_single_object, get(parsed, 0).dropFields("closed"))
        )
        .drop(text_column)
    )
