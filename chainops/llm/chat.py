"""Format chat turns for training, with images, audio and documents as placeholders.

A turn is ``<|turn|>role<|text|>content<|end|>``.  Control strings start with
``<|`` and a letter; in roles and texts every ``<`` is written ``<||``, so that no
text, nor several in a row, can forge one and reading back restores it exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainops.session import ship_code

#: A message's content is an array of these.
PART = "struct<kind: string, text: string, reference: string, width: int, height: int, seconds: double, pages: int>"
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<"), F.lit("<||"))


class PartVisitor:
    """How each kind of part is written, and how many tokens it expands to.

    Override a method to change one kind.  Each gets a part and returns its
    placeholder's name and its token count; a part of an unknown kind is text.
    """

    patch, tokens_per_second, tokens_per_page = 28, 25, 600

    def image(self, part: Column) -> tuple[str, Column]:
        return "image", F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch)

    def audio(self, part: Column) -> tuple[str, Column]:
        return "audio", F.ceil(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> tuple[str, Column]:
        return "document", part["pages"].cast("long") * self.tokens_per_page

    def _visit(self, part: Column, attached, text: Column) -> Column:
        out = text
        for kind in ("image", "audio", "document"):
            out = F.when(part["kind"] == kind, attached(*getattr(self, kind)(part))).otherwise(out)
        return out

    def written(self, parts: Column) -> Column:
        """All parts in order as one string; an attachment names its place among the parts."""
        one = lambda part, i: self._visit(part, lambda name, _: F.concat(F.lit(f"<|{name} "), i.cast("string"), F.lit("|>")), escape(part["text"]))
        return F.array_join(F.transform(parts, one), "")

    def attachments(self, parts: Column) -> Column:
        """Place, kind, reference and token count (1 if its size isn't known) of every part that isn't text."""
        one = lambda part, i: self._visit(
            part, lambda name, tokens: F.struct(i.alias("place"), F.lit(name).alias("kind"), part["reference"].alias("reference"), F.coalesce(tokens.cast("long"), F.lit(1)).alias("tokens")),
            F.lit(None).cast("struct<place: int, kind: string, reference: string, tokens: bigint>"))
        return F.filter(F.transform(parts, one), lambda a: a.isNotNull())


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None, learn_from: str = "assistant") -> DataFrame:
    """One row per turn: ``conv_id, turn, formatted, loss_start, loss_length, attachments, attached_tokens``.

    ``turns`` holds ``conv_id, turn, role, content`` (an array of ``PART``).  A
    conversation is its turns' strings in order; they stay apart, as one
    conversation may hold any share of all turns.  The loss mask covers
    ``loss_length`` code points from ``loss_start`` of ``formatted``: the content of
    turns by ``learn_from``, else nothing.  Null roles, texts and contents are empty.
    """
    visitor = visitor or PartVisitor()
    content, head = visitor.written(F.coalesce("content", F.array().cast(f"array<{PART}>"))), F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.lit("<|text|>"))
    learned = F.col("role").eqNullSafe(learn_from)
    return turns.select("conv_id", "turn", head.alias("head"), content.alias("written"), learned.alias("learned"), visitor.attachments(F.col("content")).alias("attachments")).select(
        "conv_id", "turn", F.concat("head", "written", F.lit("<|end|>")).alias("formatted"), F.when(F.col("learned"), F.char_length("head")).alias("loss_start"),
        F.when(F.col("learned"), F.char_length("written")).otherwise(0).alias("loss_length"), "attachments",
        F.coalesce(F.aggregate(F.transform("attachments", lambda a: a["tokens"]), F.lit(0).cast("long"), lambda x, y: x + y), F.lit(0)).alias("attached_tokens"))


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in a formatted string, as they were before escaping."""
    for role, text in _TURN.findall(formatted):
        yield role.replace("<||", "<"), text.replace("<||", "<")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read each conversation back from its formatted turns, in order of ``turn``.

    ``turns_sha256`` covers role, line break, text, line break of each turn, and
    ``loss_sha256`` all text under the loss mask.  Turns stream through in order with
    two running hashes, so memory doesn't grow with a conversation.  Turns of equal
    number follow each other by their strings.
    """
    ship_code(formatted.sparkSession)
    rows = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_length").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        conv, state, done = None, None, []
        close = lambda: done.append([conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]])
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or row[0] != conv:
                    if state:
                        close()
                    conv, state = row[0], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row[2]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                if row[4]:
                    learned = row[2][row[3]:row[3] + row[4]].replace("<||", "<")
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(row[2])
            if done:
                yield _table(done, names, batch.schema.field("conv_id").type)
                done = []
        if state:
            close()
            yield _table(done, names, batch.schema.field("conv_id").type)

    schema = formatted.select("conv_id").schema
    for name in names[1:]:
        schema = schema.add(name, "string" if name.endswith("sha256") else "long")
    return rows.mapInArrow(run, schema)


def _table(rows: list[list], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, id_type if i == 0 else None) for i, c in enumerate(zip(*rows, strict=True))], names)
