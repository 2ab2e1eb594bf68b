"""Chat formatting at the level of tokens.

Each turn's text is encoded on its own and set between reserved ids, which no
text can produce. The loss mask comes from prefix sums over the ids that open
and close assistant texts. In the formatted string the reserved ids read as
control strings; where a text itself contains one, an escape character inside
it keeps it from being taken for a mark, and reading back removes it again.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.bytepairs import RANK_FILE, encode_texts, load_byte_pairs, tokenizer_folder
from tablecraft.llm.words import text_slices

#: Role, and the control strings before and after its text.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
#: Turns of any other role carry its name: [ROLE]name[TEXT]text[/TEXT].
NAMED = ("[ROLE]", "[TEXT]", "[/TEXT]")
CONTROLS = (*(mark for pair in MARKS.values() for mark in pair), *NAMED)
ESCAPE = "⁠"
_INSIDE = "|".join(re.escape(control[1:]) for control in CONTROLS)
_TO_ESCAPE = re.compile(rf"([<\[]{ESCAPE}*)({_INSIDE})")
_TO_RESTORE = re.compile(rf"([<\[]{ESCAPE}*){ESCAPE}({_INSIDE})")


def escape(text: str) -> str:
    """Put one more escape character into every control string, escaped ones included."""
    return _TO_ESCAPE.sub(rf"\1{ESCAPE}\2", text)


def restore(text: str) -> str:
    """Undo ``escape``."""
    return _TO_RESTORE.sub(r"\1\2", text)


def format_turns(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``token_ids`` with the turn's marks, and ``loss_mask``.

    A conversation's sequence is its turns' ids in order of ``turn``. Reserved
    ids follow the vocabulary in the order of ``CONTROLS``. Null texts and
    roles count as empty; repeated rows are turns of their own; other columns
    are left out.
    """
    path = os.path.join(tokenizer_folder(tokenizer_dir), RANK_FILE)
    types = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_byte_pairs(path)
        reserved = {control: encoding.n_vocab + at for at, control in enumerate(CONTROLS)}
        opens, closes = (reserved[mark] for mark in MARKS["assistant"])
        for part in text_slices(batches):
            roles = part.column("role").to_pylist()
            names = [role if role not in MARKS else "" for role in roles]
            segments = pa.array([escape(s or "") for pair in zip(names, part.column("text").to_pylist(), strict=True) for s in pair], pa.large_string())
            ids, ends = encode_texts(encoding, segments, special=False)
            ends = np.concatenate([[0], ends])
            parts, sizes = [], []
            for at, role in enumerate(roles):
                name, text = (ids[ends[2 * at + k] : ends[2 * at + k + 1]] for k in (0, 1))
                before, after = MARKS.get(role, NAMED[1:])
                turn = [[reserved[before]], text, [reserved[after]]]
                if role not in MARKS:
                    turn = [[reserved[NAMED[0]]], name, *turn]
                parts += turn
                sizes.append(sum(map(len, turn)))
            tokens = np.concatenate(parts).astype(np.int32)
            opened = np.cumsum((tokens == opens).astype(np.int64) - (tokens == closes))
            mask = (opened > 0) & (tokens != opens)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (tokens, mask)]
            yield pa.RecordBatch.from_arrays([part.column("conv_id"), part.column("turn"), *lists], ["conv_id", "turn", "token_ids", "loss_mask"])

    schema = f"conv_id {types['conv_id']}, turn {types['turn']}, token_ids array<int>, loss_mask array<boolean>"
    return turns.select("conv_id", "turn", "role", "text").mapInArrow(assemble, schema)


def read_turn(ids: np.ndarray, mask: np.ndarray, encoding) -> tuple[str, str, str, str]:
    """Role, text, text under the loss mask, and the formatted string of one turn's tokens."""

    def decode(part: np.ndarray) -> str:
        return encoding.decode_bytes(part.tolist()).decode("utf-8")

    first = encoding.n_vocab
    marks = np.flatnonzero(ids >= first)
    controls = [CONTROLS[i - first] for i in ids[marks]]
    segments = [decode(ids[a + 1 : b]) for a, b in zip(marks[:-1], marks[1:], strict=True)]
    role = {pair[0]: role for role, pair in MARKS.items()}.get(controls[0])
    loss = restore(decode(ids[mask & (ids < first)]))
    shown = "".join(control + segment for control, segment in zip(controls, [*segments, ""], strict=True))
    return role if role is not None else restore(segments[0]), restore(segments[-1]), loss, shown


def read_conversations(formatted: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Read formatted turns back; one row per conversation with digests of what it says.

    Turns stream through in order, so a conversation is never held as a whole,
    however long it is. ``turns_sha256`` covers role, newline, text, newline of
    every turn; ``loss_sha256`` all text under the loss mask.
    """
    path = os.path.join(tokenizer_folder(tokenizer_dir), RANK_FILE)
    key_type = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_byte_pairs(path)
        rows: list[tuple] = []
        current, n, all_text, loss_chars, loss_text, shown_chars = None, 0, hashlib.sha256(), 0, hashlib.sha256(), 0

        def flush() -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            kinds = [formatted_key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
            rows.clear()
            return batch

        for batch in batches:
            formatted_key = batch.column("conv_id").type
            keys = batch.column("conv_id").to_pylist()
            ids, masks = batch.column("token_ids"), batch.column("loss_mask")
            for at, key in enumerate(keys):
                if n and key != current:
                    rows.append((current, n, all_text.hexdigest(), loss_chars, loss_text.hexdigest(), shown_chars))
                    n, all_text, loss_chars, loss_text, shown_chars = 0, hashlib.sha256(), 0, hashlib.sha256(), 0
                current = key
                tokens = ids[at].values.to_numpy()
                role, text, loss, shown = read_turn(tokens, masks[at].values.to_numpy(zero_copy_only=False), encoding)
                n += 1
                all_text.update(f"{role}\n{text}\n".encode())
                loss_chars += len(loss)
                loss_text.update(loss.encode())
                shown_chars += len(shown)
            if rows:
                yield flush()
        if n:
            rows.append((current, n, all_text.hexdigest(), loss_chars, loss_text.hexdigest(), shown_chars))
            yield flush()

    schema = f"conv_id {key_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = formatted.repartition(F.col("conv_id")).sortWithinPartitions("conv_id", "turn", "token_ids")
    return ordered.mapInArrow(read, schema)
