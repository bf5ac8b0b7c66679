"""Render canonical chat turns as training text with a loss mask and parse them back, using only Spark built-ins."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.llm.chat_layouts import COMMON_LAYOUTS, Layout, extract_turns
from trendloom.operators.joins import SkewedKey, checkpoint_with_size
from trendloom.operators.ranking import row_numbers
from trendloom.workspace import materialize

TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the control strings that open and close each role's turns.

    `other_role` holds three delimiters for unlisted roles: before the role name, before the text and after the text.
    `reserved` lists additional strings that must not appear unescaped in any text.

    Control strings within a text are escaped by inserting a backslash after their first character. Already escaped
    ones get an additional backslash. All other text is unchanged, and escaping is fully reversible.
    """

    roles: Mapping[str, tuple[str, str]]
    other_role: tuple[str, str, str]
    reserved: tuple[str, ...] = ()
    trained_role: str = "assistant"

    def __post_init__(self):
        controls = self._controls()
        openers = [self.other_role[0], *(opener for opener, _ in self.roles.values())]
        first_chars = {control[0] for control in controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "a control string is a lead character and then others that are no lead and no backslash"
            )
        if any(
            control != other and control.startswith(other)
            for control in controls
            for other in controls
        ):
            raise ValueError("no control string may begin with another")
        if len(set(openers)) < len(openers) or not all(
            [*self._closers(), *self.other_role]
        ):
            raise ValueError("each role needs a closer and an opener of its own")
        if set(self._closers()) & {*openers, self.other_role[1]}:
            raise ValueError("a closer may not stand inside a turn")

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._leads(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"{self._leads()}\\", "$1")

    def opener(self, role: Column) -> Column:
        role_prefix, text_prefix, _ = map(F.lit, self.other_role)
        role_cases = (
            F.when(role == name, opener) for name, (opener, _) in self.roles.items()
        )
        return F.coalesce(
            *role_cases, F.concat(role_prefix, self.escape(role), text_prefix)
        )

    def closer(self, role: Column) -> Column:
        role_cases = (
            F.when(role == name, closer) for name, (_, closer) in self.roles.items()
        )
        return F.coalesce(*role_cases, F.lit(self.other_role[2]))

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) structs, one per turn."""
        segments = F.split(formatted, _literal_alternation(self._closers()))
        return F.transform(F.slice(segments, 1, F.size(segments) - 1), self._read_turn)

    def read_trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text covered by each loss mask span."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
            ),
        )

    def _read_turn(self, segment: Column) -> Column:
        def build_turn(role: Column, escaped_text: Column) -> Column:
            return F.struct(
                role.alias("role"), self.unescape(escaped_text).alias("text")
            )

        def strip_opener(opener: str) -> Column:
            return F.substr(segment, F.lit(len(opener) + 1))

        role_prefix, text_prefix, _ = self.other_role
        name, text = (
            F.substring_index(strip_opener(role_prefix), text_prefix, side)
            for side in (1, -1)
        )
        turn_by_opener = {role_prefix: build_turn(self.unescape(name), text)}
        turn_by_opener |= {
            opener: build_turn(F.lit(role), strip_opener(opener))
            for role, (opener, _) in self.roles.items()
        }
        # An empty opener matches every segment, so try it last.
        return F.coalesce(
            *(
                F.when(segment.startswith(key), turn_by_opener[key])
                for key in sorted(turn_by_opener, reverse=True)
            )
        )

    def _controls(self) -> list[str]:
        return sorted(
            {*chain(*self.roles.values()), *self.other_role, *self.reserved} - {""}
        )

    def _closers(self) -> list[str]:
        return [self.other_role[2], *(closer for _, closer in self.roles.values())]

    def _leads(self) -> str:
        """Build a regex that captures the first character of every control string, escaped or not."""
        return (
            "("
            + "|".join(
                rf"\Q{control[0]}\E(?=\\*+\Q{control[1:]}\E)"
                for control in self._controls()
            )
            + ")"
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("", "</s>"),
    },
    other_role=("[ROLE]", "[TEXT]", "[/ROLE]"),
    reserved=("<s>",),
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render (conv_id, position, index, role, text) as rows (conv_id, part, parts, formatted, loss_spans).

    A typical conversation produces one row and needs one shuffle. Conversations with more than `part_turns` rows use
    a distributed sort and are split into `parts` of up to `part_turns` turns, regardless of their position values.
    Concatenating the parts in order gives the full text. `loss_spans` holds the [start, end) code point offsets of
    the trained role's escaped texts in `formatted`.

    Turns are ordered by position and index, nulls last, with ties broken by role and text. Duplicates are preserved.
    A null role or text is treated as empty, null conv_ids form one conversation, and other columns are ignored.
    """
    turns_df = turns_df.select("conv_id", "position", "index", "role", "text")
    return _render_turns(_assign_parts(turns_df, lambda df: df, part_turns), template)


def format_records(
    records_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    layouts: Sequence[Layout] = COMMON_LAYOUTS,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Like `format_conversations`, but parse (conv_id, position, record) rows with `extract_turns`.

    Long conversations are detected by record count, so each record is parsed only once.
    """
    records_df = records_df.select("conv_id", "position", "record")
    return _render_turns(
        _assign_parts(records_df, lambda df: extract_turns(df, layouts), part_turns),
        template,
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last(name) for name in ("position", "index", "role", "text")]


def _assign_parts(
    df: DataFrame, to_turns: Callable[[DataFrame], DataFrame], part_turns: int
) -> DataFrame:
    """Convert rows to turns, adding each turn's `part` index and its conversation's total number of `parts`."""
    if part_turns < 1:
        raise ValueError(f"a part has at least one turn, not {part_turns}")
    turn_cols = [
        "conv_id",
        "position",
        "index",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    ]
    single_part_cols = {
        "part": F.lit(0).cast("bigint"),
        "parts": F.lit(1).cast("bigint"),
    }
    long_convs = checkpoint_with_size(
        df.groupBy("conv_id").count().filter(F.col("count") > part_turns)
    )
    if not long_convs.count:
        return to_turns(df).select(*turn_cols).withColumns(single_part_cols)

    # Serialize conv_id as JSON to get a null-safe join key.
    join_key = F.to_json(F.struct("conv_id")).alias("key")
    keyed_df = df.select("*", join_key, F.xxhash64(*df.columns).alias("draw"))
    skewed_key = SkewedKey(keyed_df, "key", spread_by="draw")

    def select_turns(how: str) -> DataFrame:
        return to_turns(
            skewed_key.join(
                keyed_df, long_convs.rows.select(join_key), long_convs.strategy, how
            )
        ).select(*turn_cols)

    # The order of identical turns does not matter, so salt the sort key with the source partition ID to avoid skew.
    salted_df = select_turns("left_semi").withColumn("origin", F.spark_partition_id())
    ranked_df = row_numbers(
        materialize(salted_df),
        ["conv_id"],
        [*_turn_order(), F.col("origin")],
        size="turns",
    )
    multi_part_cols = {
        "part": F.expr(f"(rank - 1) DIV {part_turns}"),
        "parts": F.ceil(F.col("turns") / part_turns),
    }
    return (
        select_turns("left_anti")
        .withColumns(single_part_cols)
        .unionByName(
            ranked_df.withColumns(multi_part_cols).drop("origin", "rank", "turns")
        )
    )


def _render_turns(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    delimited_df = turns_df.withColumns(
        {
            "opener": template.opener(F.col("role")),
            "body": template.escape(F.col("text")),
            "closer": template.closer(F.col("role")),
        }
    )
    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = delimited_df.withColumn(
        "end",
        F.sum(F.length("opener") + F.length("body") + F.length("closer")).over(
            cumulative_window
        ),
    )

    body_end = (F.col("end") - F.length("closer")).cast("int")
    span = F.struct((body_end - F.length("body")).alias("start"), body_end.alias("end"))
    segments = F.sort_array(
        F.collect_list(
            F.struct("end", F.concat("opener", "body", "closer").alias("piece"))
        )
    )
    return offsets_df.groupBy("conv_id", "part", "parts").agg(
        F.array_join(segments["piece"], "").alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == template.trained_role, span))
        ).alias("loss_spans"),
    )


def _literal_alternation(literals: Iterable[str]) -> str:
    return "|".join(rf"\Q{literal}\E" for literal in literals)
