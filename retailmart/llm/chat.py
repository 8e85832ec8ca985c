"""Chat formatting at token level: turns become ids with reserved markers and a loss mask, and can be read back.

A turn is written as ``<turn>role<text>words of the turn</turn>``.  The three markers are single reserved ids
beyond the tokenizer's vocabulary; role and text are encoded by themselves, so no token spans a marker.  Where
a text itself holds a marker's string, or a backslash, a backslash is put before it, so that the printed form is
unambiguous too; reading back takes it off again.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MARKERS = ("<turn>", "<text>", "</turn>")
TO_ESCAPE = re.compile(r"\\|" + "|".join(MARKERS))
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escape(text: str) -> str:
    """Put a backslash before every marker string and every backslash."""
    return TO_ESCAPE.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """Take off what :func:`escape` put in."""
    return ESCAPED.sub(r"\1", text)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # strings of special tokens are ordinary text in a chat
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def assemble(role: str, text: str, tokenizer: Tokenizer, trained: bool) -> tuple[list[int], np.ndarray]:
    """Token ids of one turn, and its loss mask: 1 on the tokens of a trained text, 0 elsewhere."""
    begin, middle, end = range(tokenizer.get_vocab_size(), tokenizer.get_vocab_size() + len(MARKERS))
    role_ids, text_ids = (tokenizer.encode(escape(x), add_special_tokens=False).ids for x in (role, text))
    ids = [begin, *role_ids, middle, *text_ids, end]
    steps = np.zeros(len(ids) + 1, dtype=np.int8)
    if trained and text_ids:
        steps[len(role_ids) + 2] += 1
        steps[-2] -= 1
    return ids, np.cumsum(steps[:-1], dtype=np.int8)


def format_turns(turns: DataFrame, definition: str, trained_role: str = "assistant") -> DataFrame:
    """Every turn's tokens, its loss mask and its place in the conversation's sequence.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn.  Returns ``conv_id``, ``start``
    (tokens of the conversation before the turn), ``ids`` and ``loss_mask``; a conversation's rows in order of
    ``start`` are its sequence.  Long conversations so never have to fit in one row.

    A null role or text is empty.  Turns of the same number follow each other by role and text; repeated rows
    are turns of their own.  Rows without ``conv_id`` form one conversation.
    """

    @F.pandas_udf("ids array<int>, loss_mask array<byte>")
    def encode(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        tokenizer = _tokenizer(definition)
        return pd.DataFrame([assemble(r, t, tokenizer, r == trained_role) for r, t in zip(roles, texts)],
                            columns=["ids", "loss_mask"])

    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    encoded = filled.withColumn("out", encode("role", "text")).select("*", "out.*")
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.size("ids").cast("long")).over(before), F.lit(0).cast("long"))
    return encoded.select("conv_id", start.alias("start"), "ids", "loss_mask")


def read_turn(ids: np.ndarray, mask: np.ndarray, tokenizer: Tokenizer) -> tuple[str, str, str, int]:
    """Role, text, text under the loss mask, and printed length of one formatted turn."""
    size = tokenizer.get_vocab_size()
    middle = int(np.flatnonzero(ids == size + 1)[0])
    role, text, trained = (tokenizer.decode(part.tolist(), skip_special_tokens=False)
                           for part in (ids[1:middle], ids[middle + 1:-1], ids[mask == 1]))
    return unescape(role), unescape(text), unescape(trained), len(role) + len(text) + sum(map(len, MARKERS))


def conversation_digests(formatted: DataFrame, definition: str) -> DataFrame:
    """Read formatted conversations back and digest them, to compare with what went in.

    Returns per conversation ``n_turns``; ``turns_sha256`` over role, newline, text, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` of all text under the loss mask; and ``formatted_chars`` of the printed
    form.  Rows stream through in order, so a conversation of any length needs little memory.
    """

    def read(batches):
        tokenizer = _tokenizer(definition)
        rows = (row for b in batches for row in zip(b["conv_id"], b["ids"], b["loss_mask"]))
        for _, turns in groupby(rows, key=lambda r: None if pd.isna(r[0]) else int(r[0])):
            whole, loss, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for conv_id, ids, mask in turns:
                role, text, trained, printed = read_turn(np.asarray(ids), np.asarray(mask), tokenizer)
                whole.update(f"{role}\n{text}\n".encode())
                loss.update(trained.encode())
                n, loss_chars, chars = n + 1, loss_chars + len(trained), chars + printed
            yield pd.DataFrame({"conv_id": pd.array([None if pd.isna(conv_id) else int(conv_id)], "Int64"),
                                "n_turns": n, "turns_sha256": whole.hexdigest(), "loss_chars": loss_chars,
                                "loss_sha256": loss.hexdigest(), "formatted_chars": chars})

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "start")
    return ordered.mapInPandas(read, DIGESTS)
