"""Ball paths and their nearest neighbours against a direct search, on rows made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pytest

from touchline.operators import similar

PATHS = "opta_match_id long, period byte, sequence_no int, path array<double>"


def test_paths_are_eleven_positions_running_one_way(spark):
    rng = random.Random(2)
    rows = [(m, 1, f, rng.choice((None, -3.5, 1.0, 7.25)), rng.choice((None, -2.0, 4.5))) for m in (1, 2) for f in range(80) for _ in range(rng.randint(0, 3))]
    attacks = [(1, 1, 1, "home", 3, 3), (1, 1, 2, "away", 5, 40), (2, 1, 1, "home", 0, 79), (2, 1, 2, "away", 200, 220), (2, 1, 3, "away", 30, 36)]
    got = {r[:3]: r.path for r in similar.ball_paths(
        spark.createDataFrame(attacks, "opta_match_id long, period byte, sequence_no int, team string, start_frame int, end_frame int"),
        spark.createDataFrame(rows, "opta_match_id long, period byte, frame_id int, ball_x float, ball_y float")).collect()}
    want = {}
    for m, p, n, team, start, end in attacks:
        at = defaultdict(list)
        for r in rows:
            if r[0] == m and start <= r[2] <= end and None not in r[3:]:
                at[r[2]].append(r[3:])
        line = [min(at[f]) for f in sorted(at)]
        if line:
            want[m, p, n] = [v if team == "home" else -v for k in range(11) for v in line[k * (len(line) - 1) // 10]]
    assert got == want and len(want) >= 3


@pytest.mark.parametrize("size, matches, block", [(500, 9, 40), (4, 2, 4000), (3, 1, 4000), (0, 1, 4000)])
def test_neighbours_equal_a_direct_search(spark, monkeypatch, size, matches, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    rng = np.random.default_rng(4)
    start, step = rng.normal(0, 20, (size, 1, 2)), rng.normal(0, 2, (size, 1, 2))
    paths = start + step * np.arange(11)[None, :, None] + rng.normal(0, 0.5, (size, 11, 2))
    paths[: size // 5] = paths[:1]
    match = rng.integers(0, matches, size)
    got = defaultdict(list)
    for r in similar.similar_attacks(spark.createDataFrame([(int(match[i]), 1, i, paths[i].ravel().tolist()) for i in range(size)], PATHS)).collect():
        got[r.sequence_no].append((r.rank, r.distance_m, r.similar_sequence_no))
    for i in range(size):
        apart = np.linalg.norm(paths - paths[i], axis=2).mean(axis=1)
        exact = np.sort(apart[match != match[i]])[:5]
        mine = sorted(got[i])
        assert [m[0] for m in mine] == list(range(1, len(exact) + 1)) and len({m[2] for m in mine}) == len(mine)
        assert [m[1] for m in mine] == pytest.approx(exact.tolist()) == [apart[m[2]] for m in mine]
