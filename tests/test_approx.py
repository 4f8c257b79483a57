"""Approximate reports stay within their stated error of the exact values (DuckDB)."""

import pytest

from snapmetrics.plans import approx
from tests.oracle import duckdb_rows

LIKE_COUNTS = """SELECT photo_id, count(DISTINCT user_id) AS n FROM likes
WHERE user_id IS NOT NULL AND photo_id IS NOT NULL GROUP BY photo_id"""


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_hashtag_reach_within_five_percent(spark, data_root, data_set):
    d = f"{data_root}/{data_set}"
    _, exact = duckdb_rows(d, """WITH uses AS (SELECT DISTINCT pt.photo_id, t.tag_name FROM photo_tags pt JOIN tags t ON t.id = pt.tag_id),
        actors AS (SELECT user_id, photo_id FROM likes UNION ALL SELECT user_id, photo_id FROM comments)
        SELECT u.tag_name, count(DISTINCT a.user_id) FROM uses u JOIN actors a ON a.photo_id = u.photo_id
        WHERE a.user_id IS NOT NULL GROUP BY u.tag_name""")
    got = dict(tuple(r) for r in approx.approx_hashtag_reach(spark, d).collect())
    assert set(got) == {name for name, _ in exact}
    for name, n in exact:
        assert abs(got[name] - n) <= 0.05 * n and got[name] >= 1


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_like_quantiles_rank_error(spark, data_root, data_set):
    d = f"{data_root}/{data_set}"
    _, rows = duckdb_rows(d, LIKE_COUNTS)
    values = sorted(n for _, n in rows)
    got = approx.approx_post_like_quantiles(spark, d).first()
    for q, v in zip((0.5, 0.9, 0.99), got):
        assert v in values
        at_most = sum(1 for x in values if x <= v) / len(values)
        below = sum(1 for x in values if x < v) / len(values)
        assert at_most >= q - 0.01 and below <= q + 0.01


def test_top_liked_posts(spark, data_root):
    d = f"{data_root}/sf0.01"
    _, rows = duckdb_rows(d, LIKE_COUNTS)
    exact = dict(rows)
    total = sum(exact.values())
    got = dict(tuple(r) for r in approx.approx_top_liked_posts(spark, d).collect())
    assert len(got) == min(100, len(exact))
    assert all(abs(got[p] - exact[p]) <= 0.001 * total for p in got)
    hundredth = sorted(exact.values(), reverse=True)[99]
    assert all(p in got for p, n in exact.items() if n > hundredth + 0.002 * total)


def test_monthly_active_users_within_two_percent(spark, data_root):
    d = f"{data_root}/odd"
    _, exact = duckdb_rows(d, """WITH lp AS (SELECT user_id, photo_id, min(created_at) AS created_at FROM likes GROUP BY 1, 2),
        ev AS (SELECT user_id, created_dat AS t FROM photos UNION ALL SELECT user_id, created_at FROM lp
               UNION ALL SELECT user_id, created_at FROM comments)
        SELECT strftime(t, '%Y-%m'), count(DISTINCT user_id) FROM ev WHERE t IS NOT NULL AND user_id IS NOT NULL GROUP BY 1""")
    got = dict(tuple(r) for r in approx.approx_monthly_active_users(spark, d).collect())
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.02 * n
