"""Chat records of many layouts, brought to canonical turns and written in one template.

The nested field names of a JSON record are hashed. The hash selects a declared
:class:`Layout`, which says where the turns are. Turns are written with control
strings around them; the same strings inside a text are escaped so that reading
back gives the text that went in.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
#: What follows ``<`` or ``[`` in the control strings of common chat templates. It holds neither of the two.
CONTROL = r"(?=\|\w+\|>|/?s>|/?SYS>|/?INST\])"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where records keep their turns.

    Either ``fields`` names one field a turn, as (role, field), or ``items`` names a
    list of turns whose elements hold ``role`` and ``text``. ``roles`` renames roles.
    """

    fields: tuple[tuple[str, str], ...] = ()
    items: str = ""
    role: str = "role"
    text: str = "content"
    roles: tuple[tuple[str, str], ...] = ()

    def examples(self) -> list[str]:
        """Records with all fields of the layout; a list of turns may also be empty."""
        if not self.items:
            return [json.dumps({field: "" for _, field in self.fields})]
        return [json.dumps({self.items: turns}) for turns in ([{self.role: "", self.text: ""}], [])]

    def turns(self, record: Column) -> Column:
        """Canonical turns of a parsed record."""
        if not self.items:
            return F.array(*[F.struct(F.lit(role).alias("role"), _text(F.try_variant_get(record, f"$['{field}']", "string")).alias("text"))
                             for role, field in self.fields])
        listed = F.try_variant_get(record, f"$['{self.items}']", f"array<struct<`{self.role}`:string,`{self.text}`:string>>")

        def canonical(turn: Column) -> Column:
            role = renamed = _text(turn[self.role])
            for old, new in self.roles:
                renamed = F.when(role == old, new).otherwise(renamed)
            return F.struct(renamed.alias("role"), _text(turn[self.text]).alias("text"))

        return F.transform(listed, canonical)


#: Public layouts of instruction and chat collections.
LAYOUTS = {
    "messages": Layout(items="messages"),
    "conversations": Layout(items="conversations", role="from", text="value", roles=(("human", "user"), ("gpt", "assistant"))),
    "completion": Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    "instruction": Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    "system_instruction": Layout(fields=(("system", "system"), ("user", "instruction"), ("assistant", "output"))),
}


def _text(value: Column) -> Column:
    return F.coalesce(value, F.lit(""))


def fingerprint(record: Column) -> Column:
    """Hash of the nested field names of a parsed record, whatever the types of its values."""
    names = F.regexp_replace(F.schema_of_variant(record), r": [A-Z_]+(\([0-9, ]*\))?(?=[,>])", "")
    return F.xxhash64(names)


def canonical_turns(records: DataFrame, layouts: dict[str, Layout] = LAYOUTS, column: str = "record") -> DataFrame:
    """``records`` with ``layout`` and ``turns`` (role, text), found by the fingerprint of the JSON in ``column``.

    Null texts and roles become empty. Null records, invalid JSON and records of
    an unknown layout have a null layout and null turns. Existing columns with the
    two new names are replaced; rows are neither dropped nor merged.
    """
    parsed = F.try_parse_json(F.col(column))

    def mapped(record: Column) -> Column:
        def choose(found: Column) -> Column:
            name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
            for key, layout in layouts.items():
                known = found.isin(*[fingerprint(F.parse_json(F.lit(e))) for e in layout.examples()])
                name, turns = F.when(known, key).otherwise(name), F.when(known, layout.turns(record)).otherwise(turns)
            return F.struct(name.alias("layout"), turns.alias("turns"))

        return F.transform(F.array(fingerprint(record)), choose)[0]

    both = F.transform(F.array(parsed), mapped)[0]
    kept = [c for c in records.columns if c.lower() not in ("layout", "turns")]
    return records.select(*[F.col(f"`{c}`") for c in kept], both.alias("layout")).select(
        *[F.col(f"`{c}`") for c in kept], "layout.layout", "layout.turns")


def escape(text: Column) -> Column:
    r"""Put a backslash after the first character of each control string: ``<s>`` becomes ``<\s>``, and ``<\s>`` ``<\\s>``."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def segments(turns: Column, trained_role: str = TRAINED_ROLE) -> Column:
    """The formatted conversation in pieces (text, trained); only the texts of ``trained_role`` are trained on."""
    def pieces(turn: Column) -> Column:
        parts = ((F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)), F.lit(False)),
                 (escape(turn["text"]), turn["role"] == trained_role), (F.lit(END), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), trained.alias("trained")) for text, trained in parts])

    return F.flatten(F.transform(turns, pieces))


def joined(pieces: Column) -> Column:
    """The whole text of formatted pieces."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation."""
    def turn(piece: Column) -> Column:
        parts = F.split(F.substr(piece, F.lit(len(TURN) + 1)), r"<\|im_sep\|>")
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|im_end\|>"), lambda p: p != ""), turn)


def trained_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["trained"]), lambda p: unescape(p["text"])), "")


def format_chats(records: DataFrame, layouts: dict[str, Layout] = LAYOUTS, column: str = "record") -> DataFrame:
    """:func:`canonical_turns` with ``segments`` and ``formatted``, both null where the layout is unknown.

    A record without turns is formatted as an empty text. Existing columns with these names are replaced.
    """
    found = canonical_turns(records, layouts, column).withColumn("segments", segments(F.col("turns")))
    return found.withColumn("formatted", joined(F.col("segments")))


def digest_chats(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per formatted conversation: turns and trained text read back from the output, as counts and digests."""
    turns, loss = read_turns(F.col("formatted")), trained_text(F.col("segments"))
    read = chats.select(key, turns.alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(key, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
