"""Player identities, season totals, peaks and passing networks against direct searches over rows made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from touchline.operators.pass_network import pass_network

ROWS = ("opta_match_id long, period byte, frame_id int, player_id string, opta_player_id long, player_name string, player_position string, "
        "player_speed float, player_speed_band string, has_ball_possession boolean, event_type string")


def made_up_rows(rng):
    ids = [(f"p{n}", n) for n in range(1, 12)] + [("p1", None), (None, 2), ("", 3), ("p4", 0), ("", 0), (None, None), ("5", 6), ("p7", 8), ("p9", 8), ("p10", 9), ("lone", None)]
    rows = []
    for _ in range(900):
        who = rng.choice(ids)
        rows.append((rng.randint(1, 4), rng.randint(1, 2), rng.randrange(0, 4000), *who, rng.choice(("Ann", "Bo", "Cy", None)), rng.choice(("GK", None)),
                     rng.choice((None, 0.0, 2.5, 6.0, 8.0)), rng.choice(("sprinting", "walking", None)), rng.choice((True, False, None)), rng.choice(("pass", "shot", None))))
    return rows


def group_players(rows):
    """Groups of ids by repeated merging, and each row's group (or none)."""
    groups = []
    own = lambda r: {x for x in ((0, r[3]) if r[3] else None, (1, r[4]) if r[4] else None) if x}
    for r in rows:
        if own(r):
            touched = [g for g in groups if g & own(r)]
            groups = [g for g in groups if not g & own(r)] + [set.union(own(r), *touched)]
    return groups, lambda r: next((i for i, g in enumerate(groups) if own(r) & g), None)


def first_ids(group):
    return tuple(min((i for kind, i in group if kind == k), default=None) for k in (0, 1))


def test_influence_solves_the_networks_equations(spark):
    rng = random.Random(5)
    rows = [(m, t, *rng.sample("abcdefg"[:rng.randint(2, 7)], 2), rng.random() < 0.7) for m in (1, 2) for t in ("home", "away") for _ in range(12)]
    got = pass_network(spark.createDataFrame(rows, "opta_match_id long, team string, player_key string, receiver_key string, completed boolean")).collect()
    seen = 0
    for match, team in {r[:2] for r in rows}:
        passes = Counter(r[2:4] for r in rows if r[:2] == (match, team) and r[4])
        names = sorted({p for pair in passes for p in pair})
        n, at = len(names), {p: i for i, p in enumerate(names)}
        moves = np.zeros((n, n))
        for (a, b), k in passes.items():
            moves[at[b], at[a]] = k
        made = moves.sum(axis=0)
        moves = np.where(made > 0, moves / np.maximum(made, 1), 1 / n)
        exact = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
        own = {r.player_key: r for r in got if (r.opta_match_id, r.team) == (match, team)}
        assert sorted(own) == names
        for p in names:
            to = sorted(((-k, b) for (a, b), k in passes.items() if a == p))
            assert [(-r.passes, r.player_key) for r in own[p].receivers] == to
            assert (own[p].passes_made, own[p].passes_received) == (made[at[p]], sum(k for (_, b), k in passes.items() if b == p))
            assert own[p].influence == pytest.approx(exact[at[p]], rel=1e-9)
        seen += n
    assert seen == len(got)
