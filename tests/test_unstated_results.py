"""Reports whose result no SQL statement states: checked against brute force
or against the bounds they promise."""

import itertools
import math
from collections import Counter, defaultdict

import pytest

from soundledger import Store
from soundledger.plans import affinity, geography, sales
from tests.fixture_store import ROWS, write_fixture


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("store")))


@pytest.fixture(scope="module")
def shared(spark, data_root):
    return Store.read(spark, f"{data_root}/sf0.01")


def _current(inv):
    best = {}
    for r in inv:
        if r[0] not in best or r[9] > best[r[0]][9]:
            best[r[0]] = r
    return best


def test_approx_distinct_buyers_within_five_percent(spark, shared):
    got = {r.billing_country: r.buyers_estimate for r in geography.approx_distinct_buyers_by_country(shared).collect()}
    exact = shared.invoice.select("billing_country", "customer_id").distinct().groupBy("billing_country").count().collect()
    for r in exact:
        assert abs(got[r.billing_country] - r["count"]) <= 0.05 * r["count"]
    assert len(got) == len(exact)


def test_approx_quantiles_rank_error(spark, shared):
    pdf = shared.current_invoices().select("billing_country", "total").toPandas()
    got = {r.billing_country: r for r in geography.approx_order_value_quantiles(shared).collect()}
    for country, grp in pdf.groupby("billing_country"):
        values = sorted(float(v) for v in grp.total)
        n = len(values)
        row = got[country]
        assert row.invoices == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == float(est)]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approx_top_tracks_bounds(spark, shared):
    lines = shared.lines().where("track_id is not null").select("track_id").toPandas()
    true = Counter(lines.track_id)
    n = len(lines)
    got = [(r.track_id, r.lines_estimate) for r in sales.approx_top_tracks(shared, 100).collect()]
    assert len(got) <= 100
    for t, est in got:
        assert abs(est - true[t]) <= 0.001 * n
    kth = sorted(true.values(), reverse=True)[min(99, len(true) - 1)]
    listed = {t for t, _ in got}
    assert all(t in listed for t, c in true.items() if c > kth + 0.002 * n)


def test_frequent_genre_sets_brute_force(spark, fixture_dir):
    store = Store.read(spark, fixture_dir)
    got = {tuple(r.genres): (r.size, r.baskets) for r in affinity.frequent_genre_sets(store, 0.2).collect()}
    genre_of = {t[0]: t[4] for t in ROWS["track"]}
    known = {g[0] for g in ROWS["genre"]}
    baskets = defaultdict(set)
    for line in ROWS["invoice_line"]:
        g = genre_of.get(line[2])
        if g in known:
            baskets[line[1]].add(g)
    want = {}
    for size in range(1, 5):
        for combo in itertools.combinations(sorted(known), size):
            c = sum(1 for s in baskets.values() if set(combo) <= s)
            if c >= 0.2 * len(baskets):
                want[combo] = (size, c)
    assert got == want


def _artist_baskets():
    album_artist = {a[0]: a[2] for a in ROWS["album"]}
    track_album = {t[0]: t[2] for t in ROWS["track"]}
    baskets = defaultdict(set)
    for line in ROWS["invoice_line"]:
        artist = album_artist.get(track_album.get(line[2]))
        if artist is not None:
            baskets[line[1]].add(artist)
    return baskets


def test_artist_graph_reports(spark, fixture_dir):
    store = Store.read(spark, fixture_dir)
    weights = Counter(p for s in _artist_baskets().values() for p in itertools.combinations(sorted(s), 2))
    ranks = {r.artist_id: (r.degree, r.score) for r in affinity.artist_affinity_rank(store).collect()}
    nodes = sorted({n for p in weights for n in p})
    assert sorted(ranks) == nodes
    assert math.isclose(sum(s for _, s in ranks.values()), 1.0, abs_tol=1e-9)
    for n in nodes:
        assert ranks[n][0] == sum(1 for p in weights if n in p)
    comms = {r.artist_id: (r.community, r.size) for r in affinity.artist_communities(store, 1).collect()}
    assert set(comms) == set(nodes)
