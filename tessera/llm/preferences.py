"""Training texts from pairs of a chosen and a rejected conversation.

The turns that both conversations begin with are rendered once, as the prompt.
What follows in each is its completion. A mask marks the parts of a completion
that the assistant says, since only those are learned.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_columns

HEADER = "<|{}|>\n"
END = "<|end|>\n"

Turns = list[dict]


def shared_turns(chosen: Turns, rejected: Turns) -> int:
    """How many turns both conversations begin with."""
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))


def render(turns: Turns) -> tuple[str, list[dict]]:
    """Turns as text, each with a line for its role and an end mark, and where the assistant's words and end marks stand."""
    parts, learned, at = [], [], 0
    for turn in turns:
        header = HEADER.format(turn["role"] or "user")
        said = (turn["text"] or "") + END
        parts += [header, said]
        if turn["role"] == "assistant":
            learned.append({"start": at + len(header), "end": at + len(header) + len(said)})
        at += len(header) + len(said)
    return "".join(parts), learned


def format_preferences(df: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key``, ``n_shared``, ``prompt`` and for both conversations a completion and its mask, for every row of ``df``.

    ``chosen`` and ``rejected`` are arrays of ``role`` and ``text``, in order of the turns; a null
    array is an empty conversation. Turns are equal if role and text are, nulls included. A
    turn without a role is rendered as the user's. Masks list code point ranges, ends exclusive.
    """

    def start():
        def pair(chosen: Turns | None, rejected: Turns | None) -> tuple:
            chosen, rejected = chosen or [], rejected or []
            n = shared_turns(chosen, rejected)
            return n, render(chosen[:n])[0], *render(chosen[n:]), *render(rejected[n:])

        return lambda keys, chosen, rejected: (keys, *zip(*map(pair, chosen, rejected), strict=True))

    kind = df.schema[key].dataType.simpleString()
    mask = "array<struct<start: long, end: long>>"
    return map_columns(
        df.select(F.col(key), "chosen", "rejected"),
        f"`{key}` {kind}, n_shared long, prompt string, "
        f"chosen string, chosen_mask {mask}, rejected string, rejected_mask {mask}",
        start,
    )
