"""Similar users against all pairs: true cosines, complete lists and the share of near-best matches."""

from collections import defaultdict

import numpy as np
import pytest

from tessera.operators import similarity
from tessera.operators.similarity import similar_users
from tessera.plans.movies import user_genre_profile, user_similarity_top_k

SCHEMA = "userid BIGINT, genreid BIGINT, rating_rows BIGINT"


def check(profile, found, k, recall=0.95):
    """``profile`` as (user, genre, rows), ``found`` as rows of the result."""
    users, genres = ({v: i for i, v in enumerate(sorted({r[column] for r in profile}))} for column in (0, 1))
    vectors = np.zeros((len(users), len(genres)))
    for user, genre, rows in profile:
        vectors[users[user], genres[genre]] = rows
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    per_user = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.userid, r.rank)):
        per_user[r.userid].append(r)
    near = total = 0
    for user, i in users.items():
        rows, true = per_user.pop(user, []), -np.sort(-cosines[i])[:k]
        assert [r.rank for r in rows] == list(range(1, min(k, int((cosines[i] > 1e-12).sum())) + 1))
        assert len({r.similar_userid for r in rows} | {user}) == len(rows) + 1
        values = [r.similarity for r in rows]
        assert values == sorted(values, reverse=True)
        for r, best in zip(rows, true):
            assert r.similarity == pytest.approx(cosines[i, users[r.similar_userid]], abs=1e-9)
            near += r.similarity >= 0.97 * best
            total += 1
    assert not per_user and near >= recall * total, near / max(total, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_all_users(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    profile = [(r.userid, r.genreid, r.rating_rows) for r in user_genre_profile(spark, tables).collect()]
    check(profile, user_similarity_top_k(spark, tables).collect(), 10)


def test_copies_rare_genres_and_loners(spark):
    rng = np.random.default_rng(2)
    rows = [(u, int(g), int(rng.integers(1, 9))) for u in range(1500) for g in rng.choice(12, 4, replace=False)]
    rows += [(u, 1, 2 * u) for u in range(2000, 2900)]  # one profile, in other sizes
    rows += [(u, 77, 1) for u in (5, 900, 5000)] + [(6000, 88, 3)]  # three users of a rare genre, and one alone
    check(rows, similar_users(spark.createDataFrame(rows, SCHEMA).repartition(5), k=4).collect(), 4)
    assert similar_users(spark.createDataFrame([], SCHEMA)).count() == 0


def test_more_users_give_more_tasks(spark, monkeypatch):
    """The rows of one task don't grow with the number of users, and results stay as good."""
    monkeypatch.setattr(similarity, "TASK_ROWS", 3000)
    rng = np.random.default_rng(3)
    rows = [(u, int(g), int(rng.integers(1, 9))) for u in range(2000) for g in rng.choice(8, 3, replace=False)]
    found = similar_users(spark.createDataFrame(rows, SCHEMA), k=4)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(userid" in plan and plan.count(", 8), REPARTITION_BY_NUM") == 2
    check(rows, found.collect(), 4)
