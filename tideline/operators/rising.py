"""Alerts when a value keeps rising for some time, shared by many tasks.

State per key: its last value and, while it rises, the deadline that will raise
an alert, with the reading that armed it. A reading at or after the deadline
lets it fire; a reading that doesn't rise disarms it; a rise arms a deadline if
none is armed.

What a stretch of readings does to that state is known without the state. If
some reading after the first doesn't rise, the state after the stretch is always
the same. If all rise, a deadline fires at the first reading at or after it,
which arms the next one, and so on. Where that chain ends is found for every
reading at once, by doubling the steps; only the readings within one delay of
the first can be where a chain begins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from tideline.operators.keyed_process import KeyedProcess

#: In ``t``, ``deadline`` and ``armed``: there is none.
NONE = -1


#: (last value or None before the first, deadline, who armed it).
State = tuple[float | None, int, int]
CALM: State = None, NONE, NONE
#: What a stretch does: a single state that always follows, or, if all readings
#: after the first one rise, the first and last value, the state that follows if
#: the first reading doesn't rise, and for each reading at which a deadline can
#: fire, (time, deadline, armed) with what is armed after the stretch.
Effect = tuple[State] | tuple[float, float, State, list[tuple[int, int, int]]]


def _within(chains: list[tuple[int, int, int]], delay: int) -> list[tuple[int, int, int]]:
    """The readings up to the first one that is ``delay`` after the first."""
    ends = next((i for i, x in enumerate(chains) if x[0] >= chains[0][0] + delay), len(chains))
    return chains[:ends + 1]


def _apply(effect: Effect, state: State) -> State:
    if len(effect) == 1:
        return effect[0]
    (first, last, calm, chains), (value, deadline, armed) = effect, state
    if value is not None and first <= value:
        return calm
    for t, *next_one in chains:
        if deadline <= t:  # also if none is armed
            return last, *next_one
    return last, deadline, armed


def rising_process(delay: int) -> KeyedProcess:
    """The process over rows (seq, t, vc, deadline, armed) of a key. ``t`` never
    falls as ``seq`` grows. A first row without ``t`` brings the state of
    earlier input. Gives (id, alert_us, armed_seq, pending); deadlines that are
    armed after the last row are ``pending``."""

    def walk(key: tuple, state: State, rows: pd.DataFrame) -> tuple[State, pd.DataFrame]:
        value, deadline, armed = state
        out = []
        for seq, t, vc, old, by in zip(*(rows[c].tolist() for c in ("seq", "t", "vc", "deadline", "armed"))):
            if t == NONE:
                value, deadline, armed = vc, old, by
                continue
            if deadline != NONE and deadline <= t:
                out.append((key[0], deadline, armed, False))
                deadline = NONE
            if value is not None and vc <= value:
                deadline = NONE
            elif deadline == NONE:
                deadline, armed = t + delay, seq
            value = vc
        return (value, deadline, armed), pd.DataFrame(out, columns=["id", "alert_us", "armed_seq", "pending"])

    def effect(rows: pd.DataFrame) -> Effect:
        t, vc, seq = (rows[c].to_numpy() for c in ("t", "vc", "seq"))
        falls = np.flatnonzero(vc[1:] <= vc[:-1])
        if len(falls) or t[0] == NONE:
            first = falls[-1] + 1 if len(falls) else 0
            before = (vc[first - 1].item(), NONE, NONE) if first else CALM
            return walk(("",), before, rows.iloc[first:])[0],
        after = np.searchsorted(t, t + delay)
        ends = np.where(after < len(t), after, np.arange(len(t)))
        while (ends[ends] != ends).any():
            ends = ends[ends]
        near = int(np.searchsorted(t, t[0] + delay)) + 2
        chains = list(zip(t[:near].tolist(), (t[ends[:near]] + delay).tolist(), seq[ends[:near]].tolist()))
        calm = (vc[-1].item(), *chains[1][1:]) if len(t) > 1 else (vc[0].item(), NONE, NONE)
        return vc[0].item(), vc[-1].item(), calm, _within(chains, delay)

    def combine(a: Effect, b: Effect) -> Effect:
        if len(b) == 1:
            return b
        if len(a) == 1:
            return _apply(b, a[0]),
        first, last, calm, chains = a
        if b[0] <= last:
            return b[2],
        chains = [(t, *_apply(b, (last, *armed))[1:]) for t, *armed in chains]
        return first, b[1], _apply(b, calm), _within(chains + b[3], delay)

    def finish(key: tuple, state: State) -> pd.DataFrame | None:
        _, deadline, armed = state
        return None if deadline == NONE else pd.DataFrame(
            {"id": [key[0]], "alert_us": [deadline], "armed_seq": [armed], "pending": [True]})

    return KeyedProcess(lambda: CALM, walk, effect, combine, _apply, finish)
