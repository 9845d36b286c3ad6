"""Cheapest repair of damaged conversations.

A sound conversation has an optional system turn and then user and assistant
turns in pairs.  Repairs keep a turn, give it the role that is due, delete it
or insert an empty one.  Each has a cost, so a repair is a path through a
lattice of turns and of what the conversation may go on with.

An auction finds the shortest path.  Every node has a price; a path grows from
the start to the neighbour that offers the best deal, and shrinks by a node,
whose price then rises, where no neighbour is worth it.  When the path gets to
the end, the prices tell which steps lie on some shortest path.  Of these
paths the one whose letters come first in the alphabet is taken.

Spark brings the turns of a conversation together in order, as a few bytes
each, without their texts.  The lattice is solved in short pieces from the
last turn to the first, so the memory for a conversation is a few letters a
turn, which its audit needs anyway.  Texts are shuffled once, to write out the
repaired conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5  # added for a cut-off turn that stays

#: What stands last in the repaired conversation: nothing, the system, the user or the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: What follows each of them when the role is free to choose.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: First faults of a turn.
SOUND, BLANK, DUPLICATE, CUT = range(4)
PIECE = 16  # turns solved at a time; the auction's work grows faster than the length

_END = -1


def _steps(turns: bytes, ends: tuple[int | None, ...], last: bool, at: int, state: int) -> list[tuple[str, int, tuple[int, int]]]:
    """Steps from a node as letter, cost and next node, in the order of their letters.

    Each turn is its role's place in the lattice (0 for other roles) plus four
    times its fault.  ``ends`` is the cost from behind the last turn to the
    end of the conversation.
    """
    out: list[tuple[str, int, tuple[int, int]]] = []
    if at == len(turns):
        if ends[state] is not None:
            out.append(("", ends[state], (_END, state)))
        if last:
            out.append((INSERT, COST[INSERT], (at, DUE[state])))
        return out
    role, fault = turns[at] % 4, turns[at] // 4
    out.append((DELETE, COST[DELETE], (at + 1, state)))
    out.append((INSERT, COST[INSERT], (at, DUE[state])))
    if fault not in (BLANK, DUPLICATE):
        more = TRUNCATED if fault == CUT else 0
        if role and (role == DUE[state] or (role == SYSTEM and state == NOTHING)):
            out.append((KEEP, COST[KEEP] + more, (at + 1, role)))
        out.append((REROLE, COST[REROLE] + more, (at + 1, DUE[state])))
    return out


def solve(turns: bytes, ends: tuple[int | None, ...], last: bool) -> tuple[tuple[int, str, int], ...]:
    """The cheapest way through some turns from each state: cost, letters and last state."""
    prices: dict[tuple[int, int], int] = {}
    price = lambda node: prices.get(node, 0)
    steps = lru_cache(maxsize=None)(lambda node: _steps(turns, ends, last, *node))
    out = []
    for state in range(4):
        path = [(0, state)]
        while path[-1][0] != _END:
            node = path[-1]
            offer, best = min((cost + price(to), to) for _, cost, to in steps(node))
            if price(node) < offer:
                prices[node] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        out.append((price((0, state)), *_first_path((0, state), steps, price)))
    return tuple(out)


def _first_path(start, steps, price) -> tuple[str, int]:
    """Letters and last state of the path that comes first in the alphabet among the shortest ones.

    A step lies on a shortest path if it costs what the price falls by.  Such
    steps may still lead nowhere, so dead ends are remembered and left.
    """
    path, letters, dead = [start], [], set()
    while path[-1][0] != _END:
        node = path[-1]
        for letter, cost, to in steps(node):
            if price(node) == cost + price(to) and to not in dead:
                path.append(to)
                letters.append(letter)
                break
        else:
            dead.add(path.pop())
            letters.pop()
    return "".join(letters), path[-1][1]


#: What a plan says about a conversation.
PLAN = pa.schema(
    [*((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())]
)


class _Conversation:
    """Collects the turns of one conversation from the last to the first."""

    def __init__(self, solver) -> None:
        self.solver = solver
        self.faults = [0] * 4
        self.turns: list[int] = []  # the newest piece, last turn first
        self.pieces: list[tuple[tuple[int, str, int], ...]] = []
        self.ends: tuple[int | None, ...] = (0, None, None, 0)
        self.illegal = self.numbers = 0
        self.next_role: int | None = None
        self.low = self.high = None
        self.cost = 0

    def add(self, number: int | None, role: int, fault: int) -> None:
        self.faults[fault] += 1
        legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
        self.illegal += self.next_role is not None and (role, self.next_role) not in legal
        self.next_role = role
        if number is not None and number != self.low:
            self.numbers += 1
            self.low = number
            self.high = number if self.high is None else self.high
        self.turns.append(role + 4 * fault)
        if len(self.turns) == PIECE:
            self.solve()

    def solve(self) -> None:
        """Solve the newest piece; costs are kept relative to the least, so that pieces repeat."""
        found = self.solver(bytes(reversed(self.turns)), self.ends, not self.pieces)
        least = min(cost for cost, _, _ in found)
        self.cost += least
        self.ends = tuple(cost - least for cost, _, _ in found)
        self.pieces.append(found)
        self.turns = []

    def result(self) -> dict[str, int | str]:
        if self.turns or not self.pieces:
            self.solve()
        state, letters = NOTHING, []
        for piece in reversed(self.pieces):
            _, found, state = piece[state]
            letters.append(found)
        return {
            "gaps": 0 if self.high is None else self.high - self.low + 1 - self.numbers,
            "blank": self.faults[BLANK], "duplicate": self.faults[DUPLICATE], "truncated": self.faults[CUT],
            "illegal": self.illegal, "cost": self.cost + self.ends[NOTHING], "audit": "".join(letters),
        }


def _plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from turns that come last turn first."""
    solver = lru_cache(maxsize=1 << 16)(solve)  # most pieces look like one seen before
    conv, now, out = None, None, []

    def rows() -> pa.RecordBatch:
        keys = pa.array([key for key, _ in out], key_type)
        table = pa.RecordBatch.from_pylist([plan for _, plan in out], PLAN)
        return pa.RecordBatch.from_arrays([keys, *table.columns], ["conv", *PLAN.names])

    for batch in batches:
        key_type = batch.column("conv").type
        columns = (batch.column(c).to_pylist() for c in ("conv", "turn", "role_at", "fault"))
        for key, number, role, fault in zip(*columns, strict=True):
            if now is None or key != conv:
                if now is not None:
                    out.append((conv, now.result()))
                conv, now = key, _Conversation(solver)
            now.add(number, role, fault)
        yield rows()
        out = []
    if now is not None:
        out = [(conv, now.result())]
        yield rows()


def _turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The columns that repairs read, under fixed names, with the start and a digest of each text."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        text(role_col).alias("role"), text(text_col).alias("text"),
    )
    return rows.withColumns({"start": F.substring("text", 1, 32), "same": F.md5("text")})


#: The order of turns; those with equal numbers go by role and text.
ORDER = ("turn", "role", "start", "same")


def plan_repairs(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Returns ``conv_col``, ``gaps`` (turn numbers missing between the first and
    the last), the numbers of ``blank``, ``duplicate`` and ``truncated`` turns
    (each turn counts for its first fault), ``illegal`` (neighbouring turns
    whose roles can't follow each other), and the ``cost`` and ``audit`` of the
    repair: a letter for each turn kept, reroled, deleted or inserted.

    Turns go by number, null first; equal numbers go by role and then by text.
    A null role or text counts as one space, so such a text is blank.  Roles
    count by their first letter, and one that is not s, u or a can't be kept.
    Repeated rows are duplicate turns.  Turns without a conversation id form
    one conversation.  An empty table gives an empty result.
    """
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    first = F.substring("role", 1, 1)
    rows = _turns(turns, conv_col, turn_col, role_col, text_col).select(
        "conv", *ORDER,
        F.when(first == "s", SYSTEM).when(first == "u", USER).when(first == "a", ASSISTANT).otherwise(0).alias("role_at"),
        F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), CUT).otherwise(SOUND).alias("found"),
    )
    seen = F.row_number().over(Window.partitionBy("conv", "role", "same").orderBy(F.asc_nulls_first("turn")))
    fault = F.when((F.col("found") != BLANK) & (seen > 1), DUPLICATE).otherwise(F.col("found"))
    backwards = [*(F.desc_nulls_last(c) for c in ORDER), F.desc(F.col("fault") == DUPLICATE)]
    schema = ", ".join(f"{c.name} {'string' if c.type == pa.string() else 'long'}" for c in PLAN)
    planned = (
        rows.repartition("conv").withColumn("fault", fault).sortWithinPartitions("conv", *backwards)
        .select("conv", "turn", "role_at", "fault")
        .mapInArrow(_plan, f"conv {rows.schema['conv'].dataType.simpleString()}, {schema}")
    )
    return planned.withColumnRenamed("conv", conv_col)


def _repair(batches: Iterable[pa.RecordBatch], digests: bool) -> Iterator[tuple]:
    """Repaired turns, or a digest per conversation, from an audit followed by its turns in order."""
    state, letters, at, n, digest = NOTHING, "", 0, 0, None

    def write(role: str, text: str) -> tuple | None:
        nonlocal n
        n += 1
        if not digests:
            return conv, n, role, text
        digest.update((("\n" if n > 1 else "") + f"{role}:{text}").encode())
        return None

    def inserted() -> Iterator[tuple | None]:
        """Empty turns that stand before the next one."""
        nonlocal state, at
        while letters[at : at + 1] == INSERT:
            state, at = DUE[state], at + 1
            yield write(ROLES[state], "")

    conv = None
    for batch in batches:
        for key, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "audit", "role", "text")), strict=True):
            if audit is not None:
                if digest is not None and digests:
                    yield conv, digest.hexdigest()
                conv, letters, at, state, n, digest = key, audit, 0, NOTHING, 0, hashlib.sha256()
            else:
                letter, at = letters[at], at + 1
                if letter != DELETE:
                    system = letter == KEEP and role[:1] == "s"
                    state = SYSTEM if system else DUE[state]
                    yield write(role if letter == KEEP else ROLES[state], text)
            yield from inserted()
    if digest is not None and digests:
        yield conv, digest.hexdigest()


def apply_repairs(
    turns: DataFrame,
    plans: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    digests: bool = False,
) -> DataFrame:
    """The repaired conversations, by the audits of ``plan_repairs`` over the same turns.

    Returns ``conv_col``, ``n`` (from 1), ``role`` and ``text`` of every turn.
    With ``digests`` it returns ``conv_col`` and ``repaired_sha256`` instead,
    the SHA-256 of each conversation's ``role:text`` lines.  A digest reads its
    conversation from front to back, so a conversation's texts pass through
    one task, a few at a time.
    """
    none = F.lit(None)
    rows = _turns(turns, conv_col, turn_col, role_col, text_col).select("conv", none.cast("string").alias("audit"), *ORDER, "text")
    heads = plans.select(
        F.col(conv_col).alias("conv"), "audit", none.cast("long").alias("turn"), *(none.cast("string").alias(c) for c in (*ORDER[1:], "text"))
    )
    order: list[Column] = [F.col("conv"), F.col("audit").isNull(), *(F.asc_nulls_first(c) for c in ORDER)]
    both = heads.unionAll(rows).repartition("conv").sortWithinPartitions(*order).select("conv", "audit", "role", "text")
    fields = {"repaired_sha256": "string"} if digests else {"n": "long", "role": "string", "text": "string"}

    def rows_of(batches: Iterable[pa.RecordBatch], size: int = 1000) -> Iterator[pa.RecordBatch]:
        kinds = {"string": pa.string(), "long": pa.int64()}
        first = next(batches := iter(batches), None)
        if first is None:
            return
        types = [first.column("conv").type, *(kinds[kind] for kind in fields.values())]
        for some in batched(filter(None, _repair(chain([first], batches), digests)), size):
            columns = map(pa.array, zip(*some, strict=True), types)
            yield pa.RecordBatch.from_arrays(list(columns), ["conv", *fields])

    schema = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    repaired = both.mapInArrow(rows_of, f"conv {turns.schema[conv_col].dataType.simpleString()}, {schema}")
    return repaired.withColumnRenamed("conv", conv_col)
