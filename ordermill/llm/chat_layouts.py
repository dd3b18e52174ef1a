"""Normalise JSON records of various layouts to canonical ``(role, text)`` turns in pure Spark SQL.

A record's schema fingerprint is a hash of its sorted, nested field paths, such as
``messages[].role``. Each distinct fingerprint is matched against the declared layouts once, and the
matching layout is applied to all records with that fingerprint. To support a new format, declare a
``Layout`` for it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.steps import projection_barrier
from ordermill.llm.rows import let, null_to_empty, pack_columns, unpack_columns
from ordermill.operators.skew import lookup
from ordermill.sources.workspace import materialise

_TURNS_SCHEMA = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class FixedRoleTurn:
    """Builds one turn with a fixed role by joining the non-empty ``fields`` with blank lines."""

    role: str
    fields: Sequence[str]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        parts = (
            F.nullif(_get_variant_field(record, name), F.lit(""))
            for name in self.fields
        )
        turns = F.array(_turn(F.lit(self.role), F.concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageList:
    """Builds a turn per object in the array at ``path``, or from the record if there is no path.

    The text field may also be an array of parts, whose ``text`` values are joined with newlines.
    """

    path: str | None
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        messages = (
            _get_variant_field(record, self.path, "array<variant>")
            if self.path
            else F.array(record)
        )
        return F.transform(messages, lambda message: self._turn(message))

    def _turn(self, message: Column) -> Column:
        role = _get_variant_field(message, self.role)
        role_cases = (
            F.when(role == alias, name) for alias, name in self.role_names.items()
        )
        parts = F.array_join(
            _get_variant_field(message, self.text, "array<struct<text:string>>")[
                "text"
            ],
            "\n",
        )
        return _turn(
            F.coalesce(*role_cases, role),
            F.coalesce(parts, _get_variant_field(message, self.text)),
        )


@dataclass(frozen=True)
class Layout:
    """Defines how to extract turns from records that contain all of ``paths``."""

    name: str
    paths: Sequence[str]
    parts: Sequence[FixedRoleTurn | MessageList]


_SYSTEM_TURN = FixedRoleTurn("system", ["system"], optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _prompt_response_layout(
    prompt_fields: Sequence[str], response_field: str
) -> Layout:
    parts = [
        _SYSTEM_TURN,
        FixedRoleTurn("user", prompt_fields),
        FixedRoleTurn("assistant", [response_field]),
    ]
    return Layout(
        f"{prompt_fields[0]}_{response_field}",
        [prompt_fields[0], response_field],
        parts,
    )


def _message_list_layout(path: str, role_field: str, text_field: str) -> Layout:
    parts = [_SYSTEM_TURN, MessageList(path, role_field, text_field, _ROLE_ALIASES)]
    return Layout(path, [f"{path}[].{role_field}", f"{path}[].{text_field}"], parts)


# In priority order: the first layout that matches a fingerprint is used.
LAYOUTS = (
    _message_list_layout("messages", "role", "content"),
    _message_list_layout("conversations", "from", "value"),
    _message_list_layout("contents", "role", "parts"),
    _prompt_response_layout(["instruction", "input"], "output"),
    _prompt_response_layout(["instruction", "context"], "response"),
    _prompt_response_layout(["prompt"], "completion"),
    _prompt_response_layout(["prompt"], "response"),
    _prompt_response_layout(["question"], "answer"),
    Layout("turn_text", ["role", "text"], [MessageList(None, "role", "text")]),
    Layout("turn_content", ["role", "content"], [MessageList(None, "role", "content")]),
)


def to_json_record(*columns: Column | str) -> Column:
    """Serialise columns as a JSON record, keeping null fields so the layout is unaffected."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def build_schema_catalog(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the paths, count and layout (if any) per ``fingerprint`` of the ``record`` column."""
    fingerprinted = _with_schema_fingerprint(records.select("record"), layouts)
    schema_counts = fingerprinted.groupBy("fingerprint", "paths").agg(
        F.count("*").alias("n_records")
    )
    layout_matches = (
        F.when(
            F.size(F.array_except(F.lit(list(layout.paths)), "paths")) == 0, layout.name
        )
        for layout in layouts
    )
    return schema_counts.withColumn("layout", F.coalesce(*layout_matches))


def with_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add the ``fingerprint``, ``layout`` and canonical ``turns`` of the JSON column ``record``.

    All rows are preserved. Records that are null, are invalid JSON or match no layout get a null
    layout and no turns. Unknown fields are ignored, a null role or text becomes an empty string,
    and existing columns with the output names are replaced.
    """
    catalog = materialise(
        build_schema_catalog(records, layouts).select("fingerprint", "layout")
    )
    fingerprinted = _with_schema_fingerprint(
        pack_columns(records, record=F.col("record")), layouts
    )
    layout_cases = (
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(part.turns(F.col("parsed")) for part in layout.parts)),
        )
        for layout in layouts
    )
    turns = F.coalesce(*layout_cases, F.array().cast(_TURNS_SCHEMA))
    converted = lookup(fingerprinted, catalog, "fingerprint", "left").withColumn(
        "turns", turns
    )
    return unpack_columns(converted, "fingerprint", "layout", "turns")


def _with_schema_fingerprint(df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    # One level beyond the deepest layout path is enough to distinguish layout variants.
    depth = max(path.count(".") for layout in layouts for path in layout.paths) + 2
    parsed = df.select(
        "*", projection_barrier({"parsed": F.try_parse_json("record")})
    ).drop("record")
    paths = F.sort_array(
        _field_paths(F.col("parsed"), F.lit(None).cast("string"), depth)
    )
    with_paths = parsed.select("*", projection_barrier({"paths": paths}))
    return with_paths.withColumn("fingerprint", F.xxhash64("paths"))


def _field_paths(node: Column, path: Column, depth: int) -> Column:
    """Return the distinct field paths under the JSON value at ``path``, up to ``depth`` levels."""

    def get_object_paths(value: Column, prefix: Column) -> Column:
        def get_entry_paths(entry: Column) -> Column:
            field_path = F.concat_ws(".", prefix, entry["key"])
            child_paths = (
                [_field_paths(entry["value"], field_path, depth - 1)]
                if depth > 1
                else []
            )
            return F.concat(F.array(field_path), *child_paths)

        fields = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
        return F.coalesce(
            F.flatten(F.transform(fields, get_entry_paths)),
            F.array().cast("array<string>"),
        )

    def get_item_paths(items: Column) -> Column:
        prefix = F.when(items.isNull(), path).otherwise(
            F.concat(null_to_empty(path), F.lit("[]"))
        )
        values = F.coalesce(items, F.array(node))
        return F.array_distinct(
            F.flatten(
                F.transform(values, lambda value: get_object_paths(value, prefix))
            )
        )

    return let(F.try_variant_get(node, "$", "array<variant>"), get_item_paths)


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}", data_type)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(
        null_to_empty(role).alias("role"), null_to_empty(text).alias("text")
    )
