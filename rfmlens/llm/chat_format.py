"""Formats conversations as token ids for training, with a mask of the tokens to learn.

Each text is encoded on its own, and reserved ids that no text can give are put around it. What a
conversation says can thus never be taken for the end of a turn. So that this also holds for the
formatted text, control strings that occur in a text get a backslash after their first character.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Control strings in the order of their ids, which follow those of the vocabulary.
CONTROLS = ("[SYS]", "[/SYS]", "[INST]", "[/INST]", "<s>", "</s>", "[TURN]", "[TEXT]", "[/TURN]")
#: Control strings around the turns of a role. Other roles: [TURN] role [TEXT] text [/TURN].
ROLES = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
#: How byte-level vocabularies cut a text before they join bytes to tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}\\*(?={re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+(?={re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """Put one more backslash into every control string, so that none is left."""
    return _PLAIN.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub(lambda found: found[0][:-1], text)


@lru_cache(maxsize=2)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}
    controls = {control: max(ranks.values()) + 1 + i for i, control in enumerate(CONTROLS)}
    return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=controls)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values))


def assemble(conversations: list[list[dict]], encoding: tiktoken.Encoding) -> tuple[pa.Array, pa.Array]:
    """Token ids and loss masks of conversations, given their turns with `role` and `text`.

    A running sum over +1 where an assistant's text begins and -1 where it ends gives the mask.
    """
    ids: list[np.ndarray] = []
    learned: list[int] = []
    n_ids: list[int] = []
    n = 0
    for turns in conversations:
        for turn in turns:
            before, after = ROLES.get(turn["role"], ("[TURN]", "[/TURN]"))
            head = [encoding.encode_single_token(before)]
            if turn["role"] not in ROLES:
                head += [*encoding.encode_ordinary(escape(turn["role"])), encoding.encode_single_token("[TEXT]")]
            text = encoding.encode_ordinary(escape(turn["text"]))
            if turn["role"] == "assistant":
                learned += n + len(head), n + len(head) + len(text)
            ids.append(np.array([*head, *text, encoding.encode_single_token(after)], dtype=np.int32))
            n += len(ids[-1])
        n_ids.append(n)
    steps = np.zeros(n + 1, dtype=np.int8)
    np.add.at(steps, learned[::2], 1)
    np.add.at(steps, learned[1::2], -1)
    mask = np.cumsum(steps, dtype=np.int8)[:-1]
    return _lists(np.concatenate([np.zeros(0, dtype=np.int32), *ids]), np.array(n_ids)), _lists(mask, np.array(n_ids))


def format_chats(turns: DataFrame, vocabulary_path: str) -> DataFrame:
    """Token ids and loss mask of every conversation: `conv_id`, `input_ids`, `loss_mask`.

    Reads `conv_id`, `turn`, `role` and `text`. `vocabulary_path` names a local file of byte-level
    token ranks, one "base64 rank" a line; it is sent to the tasks. Turns are ordered by number, those
    without one last, and equal numbers by role and text. A null text or role is empty; repeated rows
    stay; rows without a conv_id make one conversation. The mask is 1 on the texts of the assistant.
    A conversation is one training example, so it must fit into one row.
    """
    vocabulary = Path(vocabulary_path).read_text()
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    chats = chats.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary)
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                ids, mask = assemble(part.column("turns").to_pylist(), encoding)
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), ids, mask], ["conv_id", "input_ids", "loss_mask"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(encode, f"conv_id {kind}, input_ids array<int>, loss_mask array<tinyint>")


def disassemble(ids: np.ndarray, mask: np.ndarray, encoding: tiktoken.Encoding) -> dict:
    """The formatted text, the turns, and the text under the mask, read back from token ids."""
    names = {encoding.encode_single_token(c): c for c in CONTROLS}
    controls = np.flatnonzero(ids >= min(names))
    pieces = [unescape(encoding.decode(x[1:].tolist())) for x in np.split(ids, controls)[1:]]
    role_of = {before: role for role, (before, _) in ROLES.items()}
    turns = []
    for place, control in enumerate(names[i] for i in ids[controls].tolist()):
        if control in role_of:
            turns.append({"role": role_of[control], "text": pieces[place]})
        elif control == "[TEXT]":
            turns.append({"role": pieces[place - 1], "text": pieces[place]})
    edges = np.flatnonzero(np.diff(mask, prepend=0, append=0))
    learned = [unescape(encoding.decode(ids[begin:end].tolist())) for begin, end in edges.reshape(-1, 2)]
    return {"formatted": encoding.decode(ids.tolist()), "turns": turns, "learned": "".join(learned)}


def read_chats(chats: DataFrame, vocabulary_path: str) -> DataFrame:
    """Read conversations back from `input_ids` and `loss_mask` of `format_chats`.

    Returns `conv_id`, `formatted` (the text with its control strings), `turns` (role and text of
    each) and `learned` (the texts under the mask, one after the other).
    """
    vocabulary = Path(vocabulary_path).read_text()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary)
        kind = pa.struct([("formatted", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.string())])
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                ids, masks = (part.column(c) for c in ("input_ids", "loss_mask"))
                read = [disassemble(i.values.to_numpy(), m.values.to_numpy(), encoding) for i, m in zip(ids, masks, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *pa.array(read, kind).flatten()], ["conv_id", "formatted", "turns", "learned"])

    conv = chats.schema["conv_id"].dataType.simpleString()
    return chats.select("conv_id", "input_ids", "loss_mask").mapInArrow(
        decode, f"conv_id {conv}, formatted string, turns array<struct<role:string,text:string>>, learned string"
    )
