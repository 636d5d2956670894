"""Format conversations with a chat template of which nothing is known but its output.

The template is rendered for one turn, then two, and so on.  What an output adds to the
one before it is the newest turn's span.  A rendering with a probe in place of the turn's
text shows where in the span the text stands.  If an output doesn't begin with the one
before it, the template rewrites history, and its spans can't serve as a loss mask.

Reading back needs no such spans for the turns themselves: their roles and texts are
parsed from the template's marks, so a wrongly marked turn shows.

Defined results for unusual input:

* a null text is empty, as is a null role; turns without a number come last, and turns
  with equal numbers are ordered by role and text, so repeated rows are turns too;
* rows without a conversation id form one conversation;
* texts may hold any characters, control strings of the template too, and be very long,
  but a conversation is formatted by one task, at a cost of the square of its turns;
* an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOSS_ROLE = "assistant"
_PRIVATE_USE = range(0xF0000, 0x10FFFE)  # code points without a meaning of their own

Turns = list[tuple[str, str]]


class Template(NamedTuple):
    """``render`` makes one string of all turns (role, text), and ``parse`` reads them back from it.

    ``restore`` undoes the escapes in a part of the string.
    """

    render: Callable[[Turns], str]
    restore: Callable[[str], str]
    parse: Callable[[str], Turns]


_CONTROL = re.compile(r"\\|<(?=/?s>|/?role>)|\[(?=/?INST\])")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(
    r"(?:(?P<user><s>\[INST\] )|<role>(?P<role>(?:[^\\<]++|\\.|<(?!/role>))*+)</role> | )"
    r"(?P<text>(?:[^\\ ]++|\\.| (?!</s>|\[/INST\]))*+)(?(user) \[/INST\]| </s>)",
    re.DOTALL,
)


def _escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def _instruction_turn(role: str, text: str) -> str:
    if role == "user":
        return f"<s>[INST] {_escape(text)} [/INST]"
    if role == "assistant":
        return f" {_escape(text)} </s>"
    return f"<role>{_escape(role)}</role> {_escape(text)} </s>"


def _restore(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _instruction_turns(text: str) -> Turns:
    """Roles and texts of all turns, told by the marks around them."""
    turns, at = [], 0
    while at < len(text):
        turn = _TURN.match(text, at)
        if turn is None:
            raise ValueError(f"no turn begins at character {at}")
        named = turn["role"]
        role = "user" if turn["user"] else LOSS_ROLE if named is None else _restore(named)
        turns.append((role, _restore(turn["text"])))
        at = turn.end()
    return turns


#: User turns between instruction marks, answers up to an end mark, other roles by name.
#: A control string inside a text gets a backslash before it, as does a backslash.
INSTRUCTIONS = Template(
    render=lambda turns: "".join(_instruction_turn(role, text) for role, text in turns),
    restore=_restore,
    parse=_instruction_turns,
)


class Formatted(NamedTuple):
    text: str
    spans: list[tuple[int, int]]  # where each turn's own text stands
    rewrites_history: bool


def _unused_character(turns: Turns, template: Template) -> str:
    """A character that neither the turns nor the template's marks contain."""
    used = set(template.render(turns)).union(*(role + text for role, text in turns))
    return next(c for c in map(chr, _PRIVATE_USE) if c not in used)


def render_turns(turns: Turns, template: Template) -> Formatted:
    """The template's output with every turn's text located in it."""
    output, spans, rewrites = template.render([]) if not turns else "", [], False
    probe = _unused_character(turns, template)
    for k, (role, _) in enumerate(turns, 1):
        longer = template.render(turns[:k])
        probed = template.render([*turns[: k - 1], (role, probe)])
        rewrites |= not longer.startswith(output)
        begin = probed.find(probe)
        end = len(longer) - (len(probed) - begin - len(probe))
        spans.append((begin, end) if begin >= 0 else (len(longer), len(longer)))
        output = longer
    return Formatted(output, spans, rewrites)


_FORMATTED = (
    "conv_id bigint, roles array<string>, text string, starts array<bigint>, "
    "ends array<bigint>, rewrites_history boolean"
)


def format_conversations(conversations: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per conversation: its formatted text, and each turn's role and span."""

    def run(rows: pa.Table) -> pa.Table:
        turns = [(r["turn"], r["role"] or "", r["text"] or "") for r in rows.to_pylist()]
        turns = [t[1:] for t in sorted(turns, key=lambda t: (t[0] is None, t[0] or 0, t[1], t[2]))]
        done = render_turns(turns, template)
        starts, ends = zip(*done.spans)
        return pa.table({
            "conv_id": rows["conv_id"].slice(0, 1).combine_chunks(),
            "roles": pa.array([[role for role, _ in turns]], pa.list_(pa.string())),
            "text": pa.array([done.text]),
            "starts": pa.array([starts], pa.list_(pa.int64())),
            "ends": pa.array([ends], pa.list_(pa.int64())),
            "rewrites_history": pa.array([done.rewrites_history]),
        })

    rows = conversations.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text"
    )
    return rows.groupBy("conv_id").applyInArrow(run, _FORMATTED)


def digest_formatted(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Parse turns from formatted texts, cut out what the loss mask covers, and sum both up by digests."""

    def run(batches):
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                turns = template.parse(row["text"])
                every = "".join(f"{role}\n{text}\n" for role, text in turns)
                mask = [s[1:] for s in zip(row["roles"], row["starts"], row["ends"]) if s[0] == LOSS_ROLE]
                loss = "".join(template.restore(row["text"][lo:hi]) for lo, hi in mask)
                digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
                found.append({
                    "conv_id": row["conv_id"],
                    "n_turns": len(turns),
                    "turns_sha256": digest(every),
                    "loss_chars": len(loss),
                    "loss_sha256": digest(loss),
                    "formatted_chars": len(row["text"]),
                    "rewrites_history": row["rewrites_history"],
                })
            if found:
                yield pa.RecordBatch.from_pylist(found, schema=_DIGESTS)

    return formatted.mapInArrow(
        run,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint, rewrites_history boolean",
    )


_DIGESTS = pa.schema([
    ("conv_id", pa.int64()),
    ("n_turns", pa.int64()),
    ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()),
    ("formatted_chars", pa.int64()),
    ("rewrites_history", pa.bool_()),
])
