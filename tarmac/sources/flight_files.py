"""Reader for flight CSV files whose headers may differ from file to file.

Spark's CSV reader assumes that all files in a read share the same column order. This module first
reads just the start of each file to get its header. It then reads all files once, by position, and
joins a lookup table with one row per file that maps positions to columns. The query plan is the
same for any number of layouts, and large files are split across tasks as usual.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, forall, get, lit, when
from pyspark.sql.types import ArrayType

from tarmac.functions.parsing import (
    DATE_FORMATS,
    finite,
    parse_decimal,
    parse_flight_date,
    whole,
)
from tarmac.joins import look_up
from tarmac.runtime import create_empty_df, new_scratch_path, create_local_df
from tarmac.schemas import (
    DATE,
    DOUBLE,
    FLIGHTS_RAW,
    FLIGHTS_RAW_BY_FILE,
    INT,
    STRING,
    make_struct,
)
from tarmac.sources.storage import HadoopFiles, is_hidden, escape_glob

log = logging.getLogger(__name__)

CSV_GLOB = "*.csv"

# Alternative header names for schema columns, and the strings that source files use for null.
HEADER_ALIASES = {"reporting_airline": "op_unique_carrier"}
MISSING_VALUES = ("", "NA", "N/A", "NULL", "NaN")

# The CSV reader fails on lines with more fields than this, counting those outside the schema.
MAX_FIELDS_PER_LINE = 250_000

_HEADER_READ_PARALLELISM = 8
_BYTE_ORDER_MARK = chr(0xFEFF)
_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^,]*),'
# The CSV reader treats a line as non-blank if it contains a character matching this pattern.
_NON_BLANK_PATTERN = r"[^\x00-\x20]"
# A very large file may be split into file_name=<name>/part=<n>/..., with the header in each part.
_PART_FILE_PATTERN = r"/file_name=([^/]+)/part=[^/]+/[^/]+\Z"


@dataclass(frozen=True)
class CsvFormat:
    """A supplier's header aliases (in normalized form) and date formats."""

    header_aliases: Mapping[str, str] = field(default_factory=HEADER_ALIASES.copy)
    date_formats: Sequence[str] = DATE_FORMATS

    def column_names(self, header: str) -> list[str]:
        """Parse a header into unquoted, trimmed, lowercase names with ``_`` for whitespace."""
        fields = re.findall(
            _CSV_FIELD_PATTERN, header.removeprefix(_BYTE_ORDER_MARK) + ","
        )
        unquoted = (re.sub(r'\A"(.*)"\Z', r"\1", text) for text in fields)
        names = ("_".join(text.lower().split()) for text in unquoted)
        return [self.header_aliases.get(name, name) for name in names]


class _FileLayout(NamedTuple):
    """A file's Spark-readable path and the 1-based position of each schema column (0 if absent)."""

    path: str
    uri: str
    file_name: str
    positions: list[int]
    has_header: bool
    has_rows: bool

    @property
    def missing_columns(self) -> str:
        column_positions = zip(FLIGHTS_RAW.names, self.positions, strict=True)
        return ",".join(name for name, position in column_positions if not position)

    @property
    def is_loadable(self) -> bool:
        return self.has_rows and any(self.positions)


class FlightDelivery:
    """A set of flight files that can be audited before loading.

    Spark treats files whose names start with ``.`` or ``_`` as hidden and does not read them, so
    they are first copied to the shared directory under a different name.
    """

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], csv: CsvFormat = CsvFormat()
    ):
        self._spark = spark
        self._paths = list(paths)
        self._csv = csv
        self._files = HadoopFiles(spark)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, csv: CsvFormat = CsvFormat()
    ) -> "FlightDelivery":
        """Create a delivery from all ``*.csv`` files in ``folder``, raising if there are none."""
        paths = HadoopFiles(spark).matching(str(folder), CSV_GLOB)
        if not paths:
            raise FileNotFoundError(f"No CSV file in {folder}")
        return cls(spark, paths, csv)

    def file_names(self) -> DataFrame:
        """Return the ``file_name`` of every file, including files with no flights."""
        names = {_source_file_name(path) for path in self._paths}
        return create_local_df(self._spark, zip(names), make_struct(file_name=STRING))

    def audit(self) -> DataFrame:
        """Return each file's non-blank data row count, missing columns and skip status."""
        lines = self._spark.read.text(
            _escaped_paths(self._layouts), recursiveFileLookup=True
        )
        line_counts = (
            lines.filter(col("value").rlike(_NON_BLANK_PATTERN))
            .groupBy(_file_uri_column())
            .count()
        )
        layout_rows = [
            (
                layout.uri,
                layout.file_name,
                layout.missing_columns,
                int(layout.has_header),
            )
            for layout in self._layouts
        ]
        layout_schema = make_struct(
            uri=STRING, file_name=STRING, missing=STRING, headers=INT
        )
        file_stats = (
            create_local_df(self._spark, layout_rows, layout_schema)
            .join(line_counts, "uri", "left")
            .groupBy("file_name")
            .agg(
                F.sum(coalesce("count", lit(0)) - col("headers")).alias("data_rows"),
                F.max("missing").alias("missing_columns"),
            )
        )
        all_columns_missing = col("missing_columns") == ",".join(FLIGHTS_RAW.names)
        return file_stats.withColumn(
            "is_skipped", (col("data_rows") == 0) | all_columns_missing
        )

    def flights(self) -> DataFrame:
        """Return one typed landing row per data line, with its ``file_name``.

        Logs a warning for each file that is skipped or has missing columns.
        """
        self._warn_of_flaws()
        loadable = [layout for layout in self._layouts if layout.is_loadable]
        if not loadable:
            return create_empty_df(self._spark, FLIGHTS_RAW_BY_FILE)

        num_fields = max(max(layout.positions) for layout in loadable)
        positional_schema = make_struct(
            **{f"field_{index}": STRING for index in range(num_fields)}
        )
        reader = self._spark.read.schema(positional_schema).option(
            "maxColumns", MAX_FIELDS_PER_LINE
        )
        lines = reader.csv(
            _escaped_paths(loadable), header=True, escape='"', recursiveFileLookup=True
        )
        fields_df = lines.select(
            _file_uri_column(), array(positional_schema.names).alias("fields")
        )

        layout_schema = make_struct(
            uri=STRING, file_name=STRING, positions=ArrayType(INT)
        )
        layout_rows = [
            (layout.uri, layout.file_name, layout.positions) for layout in loadable
        ]
        layouts_df = create_local_df(self._spark, layout_rows, layout_schema)
        return _parse_columns(
            look_up(fields_df, layouts_df, ["uri"], len(loadable)), self._csv
        )

    @cached_property
    def _layouts(self) -> list[_FileLayout]:
        with ThreadPoolExecutor(_HEADER_READ_PARALLELISM) as pool:
            return list(pool.map(self._layout, self._paths))

    def _layout(self, source_path: str) -> _FileLayout:
        with closing(self._files.lines(source_path)) as lines:
            header = next(lines, "")
            has_rows = any(re.search(_NON_BLANK_PATTERN, line) for line in lines)
        names = self._csv.column_names(header)
        positions = [
            names.index(name) + 1 if name in names else 0 for name in FLIGHTS_RAW.names
        ]
        has_header = bool(
            re.search(_NON_BLANK_PATTERN, header.removeprefix(_BYTE_ORDER_MARK))
        )

        path = source_path
        if is_hidden(source_path):
            path = self._files.copy(
                source_path, f"{new_scratch_path(self._spark, 'unhidden')}.csv"
            )
        name = _source_file_name(source_path)
        return _FileLayout(
            path, self._files.uri(path), name, positions, has_header, has_rows
        )

    def _warn_of_flaws(self) -> None:
        loadable_names = {
            layout.file_name for layout in self._layouts if layout.is_loadable
        }
        for name, missing in sorted(
            {(f.file_name, f.missing_columns) for f in self._layouts}
        ):
            if name not in loadable_names:
                log.warning("Skipping %s: it has no flights or no known column", name)
            if missing:
                log.warning("%s lacks the columns %s", name, missing)


def _parse_columns(lines: DataFrame, csv: CsvFormat) -> DataFrame:
    """Extract the schema columns from ``fields`` using each file's ``positions`` and cast them."""
    raw_columns = [
        get("fields", col("positions")[index] - 1).alias(name)
        for index, name in enumerate(FLIGHTS_RAW.names)
    ]
    df = lines.select("file_name", *raw_columns)
    parse_date = partial(parse_flight_date, formats=csv.date_formats)
    parsers = {
        INT: parse_decimal,
        DOUBLE: parse_decimal,
        DATE: parse_date,
        STRING: _null_if_missing,
    }
    for converters in (parsers, {INT: whole, DOUBLE: finite}):
        df = df.withColumns(
            {
                f.name: converters[f.dataType](col(f.name))
                for f in FLIGHTS_RAW
                if f.dataType in converters
            }
        )
    return df


def _null_if_missing(text: Column) -> Column:
    # Unlike isin, a higher-order function keeps the parsers out of whole-stage code generation.
    # Fusing them generates a method too large for the JVM to compile, which doubles the load time.
    return when(
        forall(lit(list(MISSING_VALUES)), lambda missing: text != missing), text
    )


def _escaped_paths(layouts: Sequence[_FileLayout]) -> list[str]:
    return [escape_glob(layout.path) for layout in layouts]


def _file_uri_column() -> Column:
    return col("_metadata.file_path").alias("uri")


def _source_file_name(path: str) -> str:
    part_match = re.search(_PART_FILE_PATTERN, path)
    return unquote(part_match[1]) if part_match else path.rpartition("/")[2]
