"""Chat formatting: many record layouts in, one template out.

A layout is recognised by a fingerprint, a hash of the field paths it is made
of. The fingerprint selects a declarative mapping that turns the record into
canonical turns (role, text). The template marks turns with control strings
and escapes these inside texts, so the output reads back without loss, and a
loss mask tells the assistant's words from all others.

Everything runs as SQL functions inside the JVM. A conversation becomes one
string, so it must fit one row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.texts import collected

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Roles that other layouts name differently.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

# For each layout its field paths. A plain name maps to the role its text is
# spoken in; a list of messages names its role and text fields.
LAYOUTS = {
    "turn rows": ("conv_id", "role", "text", "turn"),
    "messages": ("messages[].content", "messages[].role"),
    "exchanges": ("conversations[].from", "conversations[].value"),
    "instruction with input": ("input", "instruction", "output"),
    "instruction": ("instruction", "output"),
    "prompt and completion": ("completion", "prompt"),
    "prompt and response": ("prompt", "response"),
}
LISTS = {"messages": ("messages", "role", "content"), "exchanges": ("conversations", "from", "value")}
SPOKEN = {
    "instruction with input": (("user", ("instruction", "input")), ("assistant", ("output",))),
    "instruction": (("user", ("instruction",)), ("assistant", ("output",))),
    "prompt and completion": (("user", ("prompt",)), ("assistant", ("completion",))),
    "prompt and response": (("user", ("prompt",)), ("assistant", ("response",))),
}
KNOWN_PATHS = sorted({path for paths in LAYOUTS.values() for path in paths})

TURNS = "array<struct<role:string,text:string>>"


def fingerprint(paths: tuple[str, ...] | list[str]) -> str:
    return hashlib.sha256(" ".join(sorted(set(paths))).encode()).hexdigest()


FINGERPRINTS = {fingerprint(paths): name for name, paths in LAYOUTS.items()}


def field_paths(schema: T.StructType, above: str = "") -> list[str]:
    """Every leaf field, nested ones with their path; lists are marked []."""
    paths = []
    for field in schema.fields:
        kind, path = field.dataType, above + field.name
        if isinstance(kind, T.ArrayType):
            kind, path = kind.elementType, path + "[]"
        paths += field_paths(kind, path + ".") if isinstance(kind, T.StructType) else [path]
    return paths


def layout_of(schema: T.StructType) -> str:
    """The layout a table is in. Fields of no layout are ignored; where fields
    of several layouts meet, the first layout that is complete counts."""
    paths = set(field_paths(schema)) & set(KNOWN_PATHS)
    exact = FINGERPRINTS.get(fingerprint(list(paths)))
    found = exact or next((name for name, need in LAYOUTS.items() if paths.issuperset(need)), None)
    if not found:
        raise ValueError(f"no known chat layout among the fields {sorted(field_paths(schema))}")
    return found


def text_or_empty(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def mapped(layout: str, field) -> Column:
    """Canonical turns of a one-record layout; ``field(name)`` gives its columns."""
    if layout in LISTS:
        items, role, text = LISTS[layout]
        names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        return F.coalesce(F.transform(field(items), lambda m: F.struct(
            text_or_empty(F.coalesce(names[m[role]], m[role])).alias("role"), text_or_empty(m[text]).alias("text")
        )), F.array().cast(TURNS))
    return F.array(*[
        F.struct(F.lit(role).alias("role"), F.concat_ws(
            "\n\n", *[F.when(field(name) != "", field(name)) for name in names]
        ).alias("text"))
        for role, names in SPOKEN[layout]
    ])


def canonical_turns(table: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``conv_id`` and ``turns`` (role, text) from a table in any known layout.

    A table with one row per turn is grouped by ``conv_id`` and ordered by
    ``turn``, equal turns by role and text; repeated rows stay. Null texts and
    roles read as empty.
    """
    layout = layout_of(table.schema)
    if layout != "turn rows":
        return table.select(F.col(id_col).alias("conv_id"), mapped(layout, F.col).alias("turns"))
    turn = F.struct("turn", text_or_empty(F.col("role")).alias("role"), text_or_empty(F.col("text")).alias("text"))
    return table.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def item_paths(record: Column, items: str) -> Column:
    """Field paths of the first item of a list in a JSON object."""
    keys = F.json_object_keys(F.get_json_object(record, f"$.{items}[0]"))
    return F.transform(keys, lambda key: F.concat(F.lit(f"{items}[]."), key))


def canonical_records(table: DataFrame, json_col: str, id_col: str = "conv_id") -> DataFrame:
    """``conv_id`` and ``turns`` from a column of JSON objects whose layouts
    differ from row to row. As in ``layout_of``, other fields do not matter, and
    where fields of several layouts meet, the first layout that is complete
    counts. Records of no known layout get no turns."""
    record = F.col(json_col)
    paths = F.coalesce(F.json_object_keys(record), F.array().cast("array<string>"))
    for items, _, _ in LISTS.values():
        paths = F.concat(paths, F.coalesce(item_paths(record, items), F.array().cast("array<string>")))
    known = F.array_intersect(paths, F.array(*map(F.lit, KNOWN_PATHS)))
    hashed = F.sha2(F.array_join(F.array_sort(known), " "), 256)
    fields = [f"{i} array<struct<{r}:string,{t}:string>>" for i, r, t in LISTS.values()]
    fields += [f"{name} string" for name in sorted({n for s in SPOKEN.values() for _, ns in s for n in ns})]
    layouts = [*LISTS, *SPOKEN]
    exact = [F.when(hashed == fingerprint(LAYOUTS[name]), name) for name in layouts]
    complete = [F.when(F.size(F.array_except(F.array(*map(F.lit, LAYOUTS[name])), known)) == 0, name) for name in layouts]
    read = table.select(
        F.col(id_col).alias("conv_id"), F.coalesce(*exact, *complete).alias("layout"),
        F.from_json(record, ", ".join(fields)).alias("r"),
    )
    turns = F.array().cast(TURNS)
    for layout in layouts:
        turns = F.when(F.col("layout") == layout, mapped(layout, lambda name: F.col("r")[name])).otherwise(turns)
    return read.select("conv_id", turns.alias("turns"))


def escaped(text: Column) -> Column:
    """Puts one more backslash between ``<`` and ``|``, so no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def formatted(conversations: DataFrame) -> DataFrame:
    """``conv_id``, the ``formatted`` string and ``loss``, the spans of it (start,
    end; code points, end exclusive) that hold what the assistant says.

    A conversation without turns gives an empty string and no spans.
    """
    turns = conversations.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("head"),
        escaped(t["text"]).alias("body"), (t["role"] == "assistant").alias("learn"),
    )).alias("parts"))

    def step(at: Column, part: Column) -> tuple[Column, Column, Column]:
        start = at + F.char_length(part["head"])
        end = start + F.char_length(part["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return end + len(END), span, part["learn"]

    return turns.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        collected(F.col("parts"), F.lit(0), step, "array<struct<start:int,end:int>>").alias("loss"),
    )


def read_back(formatted_col: Column) -> Column:
    """The canonical turns that a formatted string holds."""
    parts = F.slice(F.split(formatted_col, r"<\|turn\|>", -1), 2, 2_000_000_000)

    def turn(part: Column) -> Column:
        pieces = F.split(part, r"<\|(?:text|end)\|>", -1)
        return F.struct(unescaped(pieces[0]).alias("role"), unescaped(pieces[1]).alias("text"))

    return F.transform(parts, turn)


def format_report(table: DataFrame) -> DataFrame:
    """Formats all conversations and describes each as read back from the output."""
    out = formatted(canonical_turns(table))
    spoken = F.transform("loss", lambda s: unescaped(F.substr("formatted", s["start"] + 1, s["end"] - s["start"])))
    back = out.select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"),
                      F.array_join(spoken, "").alias("spoken"))
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.char_length("spoken").cast("bigint").alias("loss_chars"), F.sha2("spoken", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
