"""In-session page moves against a brute-force ordering of every session."""

import random
from collections import Counter

import pytest

from clickscope.operators import pages
from clickscope.operators.pagerank import page_transition_rank
from tests import builders as b


def brute_force_moves(rows: list[dict]) -> Counter:
    """(from_page, to_page) -> moves, by sorting each session in Python."""
    by_session: dict[str, list[tuple[str, int]]] = {}
    for r in rows:
        t, p = r.get("action_time"), r.get("page_id")
        if p is None or t is None or len(t) != 19 or t[10] != " ":
            continue
        by_session.setdefault(r["session_id"], []).append((t, p))
    moves = Counter()
    for seq in by_session.values():
        seq.sort()
        for (_, a), (_, c) in zip(seq, seq[1:]):
            moves[(a, c)] += 1
    return moves


def long_session_rows(seed: int = 7) -> list[dict]:
    """One long session over many minutes, with ties and odd rows, plus short ones."""
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        second = rng.randrange(0, 20 * 60)
        t = f"2024-01-01 10:{second // 60:02d}:{second % 60:02d}"
        rows.append(dict(user_id=1, session_id="hot", page_id=rng.randrange(1, 6), action_time=t))
    # Repeated rows and same-second rows on different pages.
    rows += [dict(user_id=1, session_id="hot", page_id=9, action_time="2024-01-01 10:05:00")] * 4
    rows += [dict(user_id=1, session_id="hot", page_id=p, action_time="2024-01-01 10:05:59") for p in (3, 1, 2)]
    # Rows that take no part: null page, unparseable time, null time.
    rows += [
        dict(user_id=1, session_id="hot", page_id=None, action_time="2024-01-01 10:06:00"),
        dict(user_id=1, session_id="hot", page_id=4, action_time="2024-01-01T10:06:00"),
        dict(user_id=1, session_id="hot", page_id=4, action_time=None),
    ]
    for s in range(40):
        for k in range(rng.randrange(1, 6)):
            t = f"2024-01-01 11:{rng.randrange(0, 3):02d}:{rng.randrange(0, 60):02d}"
            rows.append(dict(user_id=2, session_id=f"s{s}", page_id=rng.randrange(1, 6), action_time=t))
    # A session spanning an hour gap, so its chunks are far apart.
    rows += [
        dict(user_id=3, session_id="gap", page_id=7, action_time="2024-01-01 08:00:00"),
        dict(user_id=3, session_id="gap", page_id=8, action_time="2024-01-01 09:30:00"),
        dict(user_id=3, session_id="gap", page_id=7, action_time="2024-01-02 00:00:00"),
    ]
    return rows


def test_transition_counts_match_brute_force(spark):
    rows = long_session_rows()
    got = pages.page_transition_counts(pages.page_transitions(b.actions(spark, rows)))
    moves = {(r.from_page, r.to_page): r.moves for r in got.collect()}
    assert moves == dict(brute_force_moves(rows))


def test_sessions_counted_once_per_move(spark):
    rows = long_session_rows()
    got = pages.page_transition_counts(pages.page_transitions(b.actions(spark, rows)))
    sessions = {(r.from_page, r.to_page): r.sessions for r in got.collect()}
    by_pair: dict[tuple[int, int], set] = {}
    for sid in {r["session_id"] for r in rows}:
        for pair in brute_force_moves([r for r in rows if r["session_id"] == sid]):
            by_pair.setdefault(pair, set()).add(sid)
    assert sessions == {k: len(v) for k, v in by_pair.items()}
    assert sessions[(7, 8)] == 1 and sessions[(8, 7)] == 1


def test_transitions_have_no_zero_moves(spark):
    rows = long_session_rows()
    moves = pages.page_transitions(b.actions(spark, rows))
    assert moves.where("moves <= 0").count() == 0
    assert sum(r.moves for r in moves.collect()) == sum(brute_force_moves(rows).values())


def test_rank_weights_are_move_counts(spark):
    rows = long_session_rows()
    ranks = page_transition_rank(pages.page_transitions(b.actions(spark, rows)))
    got = {r.page_id: r.rank for r in ranks.collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert set(got) == {p for pair in brute_force_moves(rows) for p in pair}


def brute_force_depth(rows: list[dict], flow: list[int]) -> dict[str, int]:
    """session -> number of leading flow steps visited in order."""
    by_session: dict[str, list[tuple[str, int]]] = {}
    for r in rows:
        t, p = r.get("action_time"), r.get("page_id")
        if p is None or t is None or len(t) != 19 or t[10] != " ":
            continue
        by_session.setdefault(r["session_id"], []).append((t, p))
    depth = {}
    for sid, seq in by_session.items():
        state = 0
        for _, p in sorted(seq):
            if state < len(flow) and flow[state] == p:
                state += 1
        if any(p in flow for _, p in seq):
            depth[sid] = state
    return depth


def funnel_rows(seed: int = 11) -> list[dict]:
    rows = long_session_rows(seed)
    rng = random.Random(seed)
    # A sparse session over three days: more than a thousand one-minute chunks.
    for i in range(400):
        minute = rng.randrange(0, 3 * 24 * 60)
        t = f"2024-01-{1 + minute // 1440:02d} {minute % 1440 // 60:02d}:{minute % 60:02d}:00"
        rows.append(dict(user_id=5, session_id="days", page_id=rng.randrange(1, 5), action_time=t))
    # Repeated identical rows matter when the flow repeats a page.
    rows += [dict(user_id=6, session_id="twice", page_id=2, action_time="2024-01-01 12:00:00")] * 3
    rows += [dict(user_id=6, session_id="twice", page_id=1, action_time="2024-01-01 11:59:59")]
    return rows


@pytest.mark.parametrize("flow", [[1, 2, 3, 4], [1, 2, 2, 3], [4, 3, 2, 1, 7, 8]])
def test_flow_depth_matches_brute_force(spark, flow):
    rows = funnel_rows()
    got = {r.session_id: r.depth for r in pages.session_flow_depth(b.actions(spark, rows), flow).collect()}
    assert got == brute_force_depth(rows, flow)


def test_funnel_counts_sessions_per_step(spark):
    rows = funnel_rows()
    flow = [1, 2, 2, 3]
    depth = brute_force_depth(rows, flow)
    got = pages.session_funnel_depth(b.actions(spark, rows), flow).orderBy("step").collect()
    expected = [sum(1 for d in depth.values() if d >= k) for k in range(1, len(flow) + 1)]
    assert [r.sessions for r in got] == expected
    assert [r.page_id for r in got] == flow
    assert got[0].step_rate is None and got[0].overall_rate == 1.0
    for prev, cur in zip(got, got[1:]):
        assert cur.step_rate == (cur.sessions / prev.sessions if prev.sessions else 0.0)


def test_funnel_reports_unreached_steps(spark):
    rows = [dict(user_id=1, session_id="s", page_id=1, action_time="2024-01-01 10:00:00")]
    got = pages.session_funnel_depth(b.actions(spark, rows), [1, 9]).orderBy("step").collect()
    assert [(r.step, r.sessions, r.step_rate, r.overall_rate) for r in got] == [
        (1, 1, None, 1.0),
        (2, 0, 0.0, 0.0),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flow_depth_on_whole_table(spark, data_root, folder):
    from clickscope.sources.tables import Tables

    actions = Tables(spark, f"{data_root}/{folder}").actions()
    rows = [r.asDict() for r in actions.select("session_id", "page_id", "action_time").collect()]
    flow = list(pages.DEFAULT_PAGE_FLOW)
    got = {r.session_id: r.depth for r in pages.session_flow_depth(actions, flow).collect()}
    assert got == brute_force_depth(rows, flow)
