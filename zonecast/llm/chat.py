"""Chat formatting on token level: conversations as token ids with a loss mask, and back.

Roles and texts are encoded apart from each other, and reserved ids, which no text can yield,
are put between them. Control strings that occur in a text are escaped, so neither the
tokenizer nor a reader of the rendered text takes them for structure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.tokens import default_tokenizer, shared_tokenizer


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is: turn mark, role, text mark, text, end mark.

    The marks have the ids from first_id on, right after the tokenizer's own. also_escaped are
    further strings with a meaning to the tokenizer or to other templates.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    first_id: int = 50257
    also_escaped: tuple[str, ...] = ("<|endoftext|>", "### User:", "### Assistant:", "### System:", "</turn>")
    loss_role: str = "assistant"

    def _controls(self) -> re.Pattern[str]:
        strings = "|".join(map(re.escape, (self.turn, self.text, self.end, *self.also_escaped)))
        return re.compile(rf"\\|(?={strings}).", re.DOTALL)

    def escape(self, text: str) -> str:
        """Put a backslash after every backslash and after the first character of every control string."""
        return self._controls().sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(
    turns: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", template: ChatTemplate = ChatTemplate(), tokenizer: str | None = None
) -> DataFrame:
    """One row per conversation: key, n_turns, input_ids and loss_mask (1 under texts of the loss role).

    Rows go by turn, nulls first, then by role and ids; null roles and texts are empty.
    Repeated rows are turns of their own. Turns are encoded where they lie, and only ids are
    gathered by conversation.
    """
    path = tokenizer or default_tokenizer()
    marks = [np.array([template.first_id + i], "<u4").tobytes() for i in range(3)]
    frame = turns.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    kinds = dict(frame.dtypes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer(path)
        for batch in batches:
            roles, texts = (list(encoder.ids([template.escape(x) for x in batch[c].to_pylist()])) for c in ("role", "text"))
            ids = [marks[0] + r + marks[1] + t + marks[2] for r, t in zip(roles, texts, strict=True)]
            # The text begins after the role and two marks, and ends before the last one.
            start = pa.array([len(r) // 4 + 2 for r in roles], pa.int32())
            yield pa.RecordBatch.from_arrays([batch["key"], batch["turn"], batch["role"], pa.array(ids, pa.binary()), start], ["key", "turn", "role", "ids", "start"])
        encoder.forget_rare_words()

    encoded = frame.mapInArrow(encode, f"key {kinds['key']}, turn {kinds['turn']}, role string, ids binary, start int")
    gathered = encoded.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "ids", "start"))).alias("turns"))
    gathered = gathered.select("key", "turns.role", "turns.ids", "turns.start")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, all_ids, masks = [], [], []
            for roles, parts, starts in zip(*(batch[c].to_pylist() for c in ("role", "ids", "start")), strict=True):
                ids = np.frombuffer(b"".join(parts), "<i4")
                ends = np.cumsum([len(p) // 4 for p in parts])
                loss = np.array([r == template.loss_role for r in roles])
                edges = np.zeros(len(ids) + 1, np.int8)
                np.add.at(edges, (np.append(0, ends[:-1]) + starts)[loss], 1)
                np.add.at(edges, ends[loss] - 1, -1)
                n.append(len(parts)), all_ids.append(ids), masks.append(np.cumsum(edges[:-1], dtype=np.int8))
            columns = [batch["key"], pa.array(n, pa.int64()), pa.array(all_ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.int8()))]
            yield pa.RecordBatch.from_arrays(columns, [key, "n_turns", "input_ids", "loss_mask"])

    return gathered.mapInArrow(assemble, f"`{key}` {kinds['key']}, n_turns bigint, input_ids array<int>, loss_mask array<tinyint>")


def read_conversations(formatted: DataFrame, *, key: str = "conv_id", template: ChatTemplate = ChatTemplate(), tokenizer: str | None = None) -> DataFrame:
    """Read formatted conversations back from their ids and masks.

    Gives key, turns (role and text), loss_texts (each run under the loss mask), and rendered,
    the conversation as one string with its marks and escapes.
    """
    path = tokenizer or default_tokenizer()
    schema = f"`{key}` {dict(formatted.dtypes)[key]}, turns array<struct<role: string, text: string>>, loss_texts array<string>, rendered string"
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = shared_tokenizer(path).tokenizer
        for batch in batches:
            turns, losses, rendered = [], [], []
            for i in range(batch.num_rows):
                ids, mask = (batch[c][i].values.to_numpy() for c in ("input_ids", "loss_mask"))
                at = np.flatnonzero(ids >= template.first_id)
                parts = decoder.decode_batch([p[1:].tolist() for p in np.split(ids, at)[1:]], skip_special_tokens=False)
                marks = [(template.turn, template.text, template.end)[k - template.first_id] for k in ids[at].tolist()]
                rendered.append("".join(m + p for m, p in zip(marks, parts, strict=True)))
                plain = [template.unescape(p) for p in parts]
                turns.append([{"role": r, "text": t} for r, t in zip(plain[::3], plain[1::3], strict=True)])
                runs = np.flatnonzero(np.diff(mask, prepend=0, append=0)).reshape(-1, 2).tolist()
                losses.append([template.unescape(t) for t in decoder.decode_batch([ids[a:b].tolist() for a, b in runs], skip_special_tokens=False)])
            columns = [batch[key], pa.array(turns, pa.list_(turn)), pa.array(losses, pa.list_(pa.string())), pa.array(rendered, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [key, "turns", "loss_texts", "rendered"])

    return formatted.select(key, "input_ids", "loss_mask").mapInArrow(read, schema)
