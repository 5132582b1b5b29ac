"""Format conversations as training text with turn markers, reversible escaping and a loss mask."""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tarmac.llm.expressions import let, null_to_empty, cumulative_sum
from tarmac.llm.reply_trees import select_best_paths
from tarmac.llm.tasks import make_arrow_udf

_ESCAPE_PATTERN = r"(?s)\\(.)"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``.

    Within a role or text, backslashes are doubled and markers are escaped by inserting a backslash
    after their first character. Content can therefore never be mistaken for a marker, and
    unescaping only has to drop the backslash before each escaped character.
    """

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for marker in (self.opening, self.separator, self.closing):
            overlaps_itself = any(
                marker.startswith(marker[i:]) for i in range(1, len(marker))
            )
            if len(marker) < 2 or "\\" in marker or overlaps_itself:
                raise ValueError(
                    f"{marker!r} is too short, holds a backslash or overlaps itself"
                )

    def render(self, turns: Column) -> Column:
        """Render an array of (``role``, ``text``) turns as a struct of ``text`` and ``loss_spans``.

        Span offsets are in code points and cover exactly the escaped texts of the trained roles.
        """

        def build_parts(turn: Column) -> Column:
            role = self._escape(
                turn["role"], self.opening, self.closing, self.separator
            )
            return struct(
                concat(lit(self.opening), role, lit(self.separator)).alias("head"),
                self._escape(turn["text"], self.opening, self.closing).alias("body"),
                null_to_empty(turn["role"]).isin(*self.trained_roles).alias("trained"),
            )

        def build_loss_span(part: Column, turn_end: Column) -> Column:
            end = turn_end - len(self._ending)
            start = end - length(part["body"])
            return when(part["trained"], struct(start.alias("start"), end.alias("end")))

        def concat_turns(parts: Column) -> Column:
            rendered = transform(
                parts, lambda p: concat(p.head, p.body, lit(self._ending))
            )
            end_offsets = cumulative_sum(transform(rendered, lambda turn: length(turn)))
            spans = array_compact(zip_with(parts, end_offsets, build_loss_span))
            return struct(
                array_join(rendered, "").alias("text"), spans.alias("loss_spans")
            )

        return let(transform(turns, build_parts), concat_turns)

    def parse(self, text: Column) -> Column:
        """Parse a rendered conversation into an array of (``role``, ``text``) turns."""

        def parse_turn(raw_turn: Column) -> Column:
            content = substr(raw_turn, lit(len(self.opening) + 1))
            fields = split(content, _quote_regex(self.separator), 2)
            role, body = (
                regexp_replace(fields[i], _ESCAPE_PATTERN, "$1") for i in (0, 1)
            )
            return struct(role.alias("role"), body.alias("text"))

        return transform(
            array_remove(split(text, _quote_regex(self._ending)), ""), parse_turn
        )

    @property
    def _ending(self) -> str:
        return self.closing + "\n"

    @staticmethod
    def _escape(content: Column, *markers: str) -> Column:
        patterns = [
            f"{_quote_regex(marker[0])}(?={_quote_regex(marker[1:])})"
            for marker in markers
        ]
        return regexp_replace(
            null_to_empty(content), "|".join([r"\\", *patterns]), r"$0\\"
        )


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    paths_per_tree: int | None = 1,
) -> DataFrame:
    """Render each selected path of each reply tree as one conversation.

    Returns ``conv_id``, ``branch``, ``branch_score``, ``text`` and ``loss_spans``. See
    :func:`tarmac.llm.reply_trees.select_best_paths` for the input schema and path selection. A null
    role or text is treated as empty, and texts are never truncated. Each path becomes one row, so
    only a single path has to fit in a task's memory.
    """
    turn = struct("depth", "role", "text")
    paths = (
        select_best_paths(messages, paths_per_tree)
        .groupBy("conv_id", "branch", "branch_score")
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )
    rendered = paths.withColumn("chat", template.render(col("turns")))
    return rendered.select("conv_id", "branch", "branch_score", "chat.*")


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text a model would be trained on: all loss spans, concatenated and unescaped."""
    return make_arrow_udf(_extract_masked_texts, "string")(text, loss_spans)


def _extract_masked_texts(texts: pa.Array, masks: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), masks.to_pylist(), strict=True)
    loss_texts = (
        "".join(text[span["start"] : span["end"]] for span in mask)
        for text, mask in rows
    )
    return pa.array(
        [re.sub(_ESCAPE_PATTERN, r"\1", text) for text in loss_texts], pa.string()
    )


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
