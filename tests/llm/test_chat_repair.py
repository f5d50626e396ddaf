"""Chat repair against a shortest-path search; all chats are made up for these tests."""

from __future__ import annotations

import heapq
import random
from itertools import groupby

from shelfcast.llm.chat_repair import FOLLOWS, cheapest_edits, repair_chats

CHAT = "conv_id long, turn long, role string, text string, cost string"


def searched(symbols):
    """The cheapest edits, of equal ones the first in ASCII order, by trying all of them."""
    best, queue = {}, [(0, "", 0, 0)]
    while True:
        cost, audit, row, place = heapq.heappop(queue)
        if row == len(symbols) and place in (0, 3):
            return cost, audit
        due = 3 if place == 2 else 2
        steps = [(cost + 3, audit + "I", row, due)]
        if row < len(symbols):
            role, fault = symbols[row]
            steps.append((cost + 4, audit + "D", row + 1, place))
            if fault not in "bd":
                extra = 3 * (fault == "t")
                steps.append((cost + 3 + extra, audit + "R", row + 1, due))
                if role in FOLLOWS[place]:
                    steps.append((cost + extra, audit + "K", row + 1, FOLLOWS[place][role]))
        for step in steps:
            if step[2:] not in best or step[:2] < best[step[2:]]:
                best[step[2:]] = step[:2]
                heapq.heappush(queue, step)


def test_edits_match_a_search():
    rng = random.Random(3)
    for _ in range(3000):
        symbols = []
        for _ in range(rng.randint(0, 5)):
            symbols += [rng.choice("sua?") + rng.choice("bdt...")] * rng.randint(1, 4)
        assert cheapest_edits([(s, len(list(same))) for s, same in groupby(symbols)]) == searched(symbols)


def test_very_long_runs():
    cost, audit = cheapest_edits([("u.", 1_000_001), ("a.", 1)])
    assert (cost, len(audit), audit[-2:]) == (3 * 500_000, 1_000_002, "KK")


def test_repaired_messages(spark):
    rows = [
        (1, 1, "user", "Hi."), (1, 0, "system", "Be kind."), (1, 4, "assistant", "Yes!"), (1, 4, "assistant", "Yes!"),
        (2, None, "user", None), (2, None, None, "What?"), (2, 5, "user", "So\n"),
        (None, 0, "user", ""), (3, 0, "assistant", "A."), (3, 1, "assistant", "B."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], CHAT)
    found = {r.conv_id: r for r in repair_chats(table).collect()}
    assert {k: tuple(r)[1:8] for k, r in found.items()} == {
        1: (2, 0, 1, 0, 1, 4, "KKKD"),
        2: (0, 1, 0, 1, 2, 12, "DDD"),
        None: (0, 1, 0, 0, 0, 4, "D"),
        3: (0, 0, 0, 0, 1, 3, "RK"),
    }
    assert [(m.role, m.text) for m in found[1].messages] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Yes!")]
    assert found[None].messages == []
    assert repair_chats(table.limit(0)).count() == 0
