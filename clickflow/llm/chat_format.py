"""Turn chat records of different layouts into one training text with a loss mask.

Datasets store chats in different shapes: a prompt with its completion, an
instruction with an optional input, or a list of messages.  A record's layout
is recognised by a fingerprint, the hash of its sorted nested field paths.
Each known fingerprint selects a declarative mapping to canonical turns
(``role``, ``text``).

The template writes a turn as ``### role:``, a new line, the text and
``</turn>``.  Control strings inside roles and texts are escaped, so the turns
can always be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURNS = "array<struct<role:string,text:string>>"
#: The escape comes last when reading back: each code is two characters and every backslash begins one.
CODES = (("\\", "\\b"), ("</turn>", "\\t"), ("###", "\\h"))
LINE_CODE = ("\n", "\\n")
END = "</turn>"


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns.

    Either ``messages`` names a list, with ``role`` and ``text`` as its
    elements' fields, or ``turns`` gives each turn's role and the fields
    whose values, joined by a blank line, are its text.
    """

    paths: tuple[str, ...]
    messages: str | None = None
    role: str = "role"
    text: str = "content"
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()


LAYOUTS = (
    Layout(("messages[].content", "messages[].role"), "messages"),
    Layout(("messages[].role", "messages[].text"), "messages", text="text"),
    Layout(("conversations[].from", "conversations[].value"), "conversations", "from", "value"),
    Layout(("completion", "prompt"), turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(("prompt", "response"), turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(("instruction", "output"), turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(("input", "instruction", "output"),
           turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(("instruction", "output", "system"),
           turns=(("system", ("system",)), ("user", ("instruction",)), ("assistant", ("output",)))),
)
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: Column) -> Column:
    """The hash of a record's field paths, whatever their order."""
    return F.sha2(F.array_join(F.array_sort(F.array_distinct(paths)), "\n"), 256)


def json_paths(record: Column) -> Column:
    """The paths of a JSON object's fields; fields of listed objects appear as ``list[].field``.

    All elements of a list count, so a list of mixed objects has paths of its own.
    """
    fields = F.coalesce(F.json_object_keys(record), F.array().cast("array<string>"))

    def inner(name: Column) -> Column:
        value = F.try_variant_get(F.try_parse_json(record), F.lit("$"), "map<string,variant>")[name]
        elements = F.try_variant_get(value, "$", "array<map<string,variant>>")
        listed = F.flatten(F.transform(elements, lambda e: F.coalesce(F.map_keys(e), F.array().cast("array<string>"))))
        return F.when(F.coalesce(F.size(listed), F.lit(0)) > 0, F.transform(listed, lambda f: F.concat(name, F.lit("[]."), f))
                      ).otherwise(F.array(name))

    return F.flatten(F.transform(fields, inner))


def _listed_fields(kind: DataType) -> list[str] | None:
    """The field names of a list of structs; None for other types."""
    return kind.elementType.names if isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType) else None


def struct_paths(record: Column, kind: StructType) -> Column:
    """The same paths for a struct: those of its fields that hold a value in this row."""
    found = []
    for field in kind:
        value, listed = record[field.name], _listed_fields(field.dataType)
        if listed is None:
            found.append(F.when(value.isNotNull(), F.lit(field.name)))
        for name in listed or ():
            found.append(F.when(F.exists(value[name], F.isnotnull), F.lit(f"{field.name}[].{name}")))
    return F.array_compact(F.array(*found))


def _parsed(record: Column, layout: Layout) -> Column:
    """The fields of ``layout`` in a JSON object, as a struct."""
    if layout.messages:
        return F.struct(F.from_json(
            F.get_json_object(record, f"$.{layout.messages}"),
            f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>").alias(layout.messages))
    return F.from_json(record, ", ".join(f"`{name}` string" for name in layout.paths))


def _turns(record: Column, layout: Layout) -> Column:
    if layout.messages:
        return F.transform(record[layout.messages], lambda m: F.struct(
            m[layout.role].alias("role"), F.coalesce(m[layout.text], F.lit("")).alias("text")))
    turns = [F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *[F.nullif(record[f], F.lit("")) for f in fields]).alias("text"))
             for role, fields in layout.turns]
    return F.array(*turns)


def _can_hold(kind: StructType, layout: Layout) -> bool:
    """Whether a struct has all fields of ``layout``."""
    listed = {f.name: _listed_fields(f.dataType) for f in kind}
    if layout.messages:
        return {layout.role, layout.text} <= set(listed.get(layout.messages) or ())
    return set(layout.paths) <= set(listed)


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout``, the fingerprint, and ``turns``.

    ``record`` holds a JSON object or a struct.  Structs take texts of any
    length; Spark's JSON functions stop at about 20 million characters, and a
    longer JSON text counts as unreadable.  Text that is not an object, or a
    layout without a mapping, gives NULL turns, so callers can count and keep
    such rows.  A NULL text is an empty one.  Input columns of these names are
    replaced.
    """
    kind, source = records.schema[record].dataType, F.col(record)
    nested = isinstance(kind, StructType)
    known = F.col("layout")
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        if nested and not _can_hold(kind, layout):
            continue
        values = source if nested else _parsed(source, layout)
        turns = F.when(known == fingerprint(F.array(*map(F.lit, layout.paths))), _turns(values, layout)).otherwise(turns)
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    renamed = F.transform(turns, lambda t: F.struct(
        F.coalesce(names[t["role"]], t["role"], F.lit("")).alias("role"), t["text"].alias("text")))
    paths = struct_paths(source, kind) if nested else json_paths(source)
    return records.withColumn("layout", fingerprint(paths)).withColumn("turns", renamed)


def escape(text: Column, codes=CODES) -> Column:
    for plain, code in codes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column, codes=CODES) -> Column:
    for plain, code in reversed(codes):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_chats(chats: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``chats`` with ``formatted``, their ``turns`` in the template, and ``loss_spans``.

    A span is the ``start`` (from 1) and ``length`` in characters of one
    escaped text of ``learned_role``.  NULL turns give an empty text and no span.
    """
    head = lambda t: F.concat(F.lit("### "), escape(t["role"], (*CODES, LINE_CODE)), F.lit(":\n"))
    pieces = F.transform(F.coalesce("turns", F.array().cast(TURNS)), lambda t: F.struct(
        head(t).alias("head"), escape(t["text"]).alias("text"), (t["role"] == learned_role).alias("learned")))
    start = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, p: Column) -> Column:
        begin, length = state["next"] + F.length(p["head"]), F.length(p["text"])
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct(
            (begin + length + len(END)).alias("next"),
            F.when(p["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return (
        chats.withColumn("_pieces", pieces)
        .withColumn("formatted", F.array_join(
            F.transform("_pieces", lambda p: F.concat(p["head"], p["text"], F.lit(END))), ""))
        .withColumn("loss_spans", F.aggregate("_pieces", start, add)["spans"])
        .drop("_pieces")
    )


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted chat."""
    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescape(F.substring_index(part, ":\n", 1).substr(F.lit(5), F.length(part)), (*CODES, LINE_CODE)).alias("role"),
        unescape(part.substr(F.instr(part, "\n") + 1, F.length(part))).alias("text")))


def learned_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.col(formatted).substr(s["start"], s["length"]))), "")


def records_from_rows(rows: DataFrame) -> DataFrame:
    """One ``record`` with its ``messages`` per ``conv_id``, from a row per turn.

    Turns go by ``turn``; repeated turn numbers by role, then text.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("held")).select(
        "conv_id",
        F.struct(F.transform("held", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("content"))).alias("messages")).alias("record"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the learned text, both read back from the formatted chat."""
    chats = format_chats(canonical_turns(records_from_rows(rows)))
    told = F.transform(read_turns(), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.withColumns({"_told": told, "_learned": learned_text()}).select(
        "conv_id", F.size("_told").cast("long").alias("n_turns"),
        F.sha2(F.array_join("_told", ""), 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
