"""Chat records of mixed layouts, turned into canonical turns by built-in functions alone.

The nested field paths of each JSON record are hashed into a fingerprint, which selects a declarative `Layout`.
Only paths that some layout names enter the hash, so metadata fields and the order of keys do not matter.
A path is written like `messages[].role`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FieldTurn:
    """A turn of a fixed role, whose text is that of some fields, joined by blank lines."""

    role: str
    paths: tuple[str, ...]
    keep_empty: bool = True

    def turns(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            *(F.nullif(_extract_text(record, path), F.lit("")) for path in self.paths),
        )
        turns = F.array(_turn_struct(F.lit(self.role), text))
        return (
            turns
            if self.keep_empty
            else F.filter(turns, lambda turn: turn["text"] != "")
        )


@dataclass(frozen=True)
class MessageTurns:
    """Turns that name their own role: one per item of the list `within`, or else the record itself."""

    role: str
    text: str
    within: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        prefix = f"{self.within}[]." if self.within else ""
        return prefix + self.role, prefix + self.text

    def turns(self, record: Column) -> Column:
        messages = (
            F.try_variant_get(record, f"$.{self.within}", "array<variant>")
            if self.within
            else F.array(record)
        )
        return F.transform(
            messages,
            lambda message: _turn_struct(
                self._role_of(message), _extract_text(message, self.text)
            ),
        )

    def _role_of(self, message: Column) -> Column:
        role = F.try_variant_get(message, f"$.{self.role}", "string")
        return F.coalesce(
            *(F.when(role == theirs, ours) for theirs, ours in self.role_names.items()),
            role,
        )


@dataclass(frozen=True)
class Layout:
    """How one kind of record maps to turns. It has every path of its `sources`, but may lack the `optional` ones."""

    name: str
    sources: tuple[FieldTurn | MessageTurns, ...]
    optional: tuple[str, ...] = ()

    def shapes(self) -> list[frozenset[str]]:
        """Every set of paths that a record of this layout can have."""
        required = frozenset(
            path for source in self.sources for path in source.paths
        ) - set(self.optional)
        extras = (
            combinations(self.optional, size) for size in range(len(self.optional) + 1)
        )
        return [required.union(extra) for extra in chain(*extras)]


_SYSTEM_TURN = FieldTurn("system", ("system",), keep_empty=False)
_PROMPT_TURN = FieldTurn("user", ("prompt",))
_INSTRUCTION_TURN = FieldTurn("user", ("instruction", "input"))
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

# The layouts in which public instruction and chat data sets usually come.
COMMON_LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_TURN, MessageTurns("role", "content", "messages")),
        ("system", "prompt"),
    ),
    Layout(
        "speakers",
        (_SYSTEM_TURN, MessageTurns("from", "value", "conversations", _ROLE_ALIASES)),
        ("system",),
    ),
    Layout("authored", (MessageTurns("message.author.role", "message.content.parts"),)),
    Layout("turn", (MessageTurns("role", "text"),)),
    Layout(
        "instruction",
        (_SYSTEM_TURN, _INSTRUCTION_TURN, FieldTurn("assistant", ("output",))),
        ("system", "input", "text"),
    ),
    Layout(
        "completion",
        (_SYSTEM_TURN, _PROMPT_TURN, FieldTurn("assistant", ("completion",))),
        ("system",),
    ),
    Layout("open_instruction", (_SYSTEM_TURN, _INSTRUCTION_TURN), ("system", "input")),
    Layout("open_prompt", (_SYSTEM_TURN, _PROMPT_TURN), ("system",)),
)


def extract_turns(
    records: DataFrame, layouts: Sequence[Layout] = COMMON_LAYOUTS
) -> DataFrame:
    """Turn (conv_id, position, record) into rows (conv_id, position, index, role, text, layout), without a shuffle.

    A record is JSON text with a whole conversation or a part of one. `position` orders a conversation's records
    and `index` the turns of a record. A null role or text is empty; null ids and positions and repeated records
    are passed on; other columns are ignored. A record that is null, not JSON or of no known layout gives no
    turns and shows up in `layout_census`.
    """
    matched = _with_layouts(records, layouts)
    turns = (
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(source.turns(F.col("record")) for source in layout.sources)),
        )
        for layout in layouts
    )
    listed = matched.select(
        "conv_id",
        "position",
        "layout",
        F.posexplode(F.coalesce(*turns)).alias("index", "turn"),
    )
    return listed.select("conv_id", "position", "index", "turn.*", "layout")


def profile_layouts(
    records: DataFrame, layouts: Sequence[Layout] = COMMON_LAYOUTS
) -> DataFrame:
    """Per `fingerprint`, its `layout` (null if it has none), its number of `records` and the `paths` of one of them."""
    groups = _with_layouts(records, layouts).groupBy("fingerprint", "layout")
    return groups.agg(F.count("*").alias("records"), F.max("paths").alias("paths"))


def _with_layouts(records: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    names = {}
    for layout in layouts:
        for shape in layout.shapes():
            if names.setdefault(shape, layout.name) != layout.name:
                raise ValueError(
                    f"layouts {names[shape]} and {layout.name} both claim the paths {sorted(shape)}"
                )
    known = sorted(frozenset().union(*names))
    depth = max(1 + path.count(".") + path.count("[]") for path in known)
    registry = F.create_map(
        *chain(
            *(
                (_schema_fingerprint(F.lit(list(shape))), F.lit(name))
                for shape, name in names.items()
            )
        )
    )
    return (
        records.select(
            "conv_id", "position", F.try_parse_json("record").alias("record")
        )
        .withColumn(
            "paths",
            F.array_distinct(
                _extract_paths(F.col("record"), F.lit(None).cast("string"), depth)
            ),
        )
        .withColumn(
            "fingerprint", _schema_fingerprint(F.array_intersect("paths", F.lit(known)))
        )
        .withColumn("layout", F.try_element_at(registry, "fingerprint"))
    )


def _schema_fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.sort_array(paths), "\n"))


def _extract_paths(value: Column, path: Column, depth: int) -> Column:
    """The paths of the fields and list items inside a variant, down to `depth` levels."""

    def child(child_path: Column, child_value: Column) -> Column:
        return F.struct(child_path.alias("path"), child_value.alias("value"))

    def own_and_below(node: Column) -> Column:
        own = F.array(node["path"])
        return (
            own
            if depth == 1
            else F.concat(own, _extract_paths(node["value"], node["path"], depth - 1))
        )

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    items = F.try_variant_get(value, "$", "array<variant>")
    children = F.coalesce(
        F.transform(
            fields,
            lambda entry: child(F.concat_ws(".", path, entry["key"]), entry["value"]),
        ),
        F.transform(
            items, lambda item: child(F.concat_ws("", path, F.lit("[]")), item)
        ),
    )
    return F.coalesce(F.flatten(F.transform(children, own_and_below)), F.array())


def _extract_text(value: Column, path: str) -> Column:
    """The text of a field. A list is one of parts, each a string or an object with `text`; other parts are skipped."""

    def text_of(part: Column) -> Column:
        is_object = F.try_variant_get(part, "$", "map<string, variant>").isNotNull()
        return F.when(is_object, F.try_variant_get(part, "$.text", "string")).otherwise(
            part.cast("string")
        )

    parts = F.transform(
        F.try_variant_get(value, f"$.{path}", "array<variant>"), text_of
    )
    return F.coalesce(
        F.array_join(parts, ""),
        F.try_variant_get(value, f"$.{path}", "string"),
        F.lit(""),
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), text.alias("text"))
