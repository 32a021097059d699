"""Reports sum up a track's order lines before they look it up in the catalogue."""

import pytest

from soundledger import Store
from soundledger.plans import sales, trends
from soundledger.sources.store import SCHEMAS
from tests.fixture_store import ROWS


@pytest.mark.parametrize("report", [
    sales.genre_units_abroad, sales.genre_units_home, sales.media_type_sales, sales.top_artists_per_country,
    sales.country_genre_opportunity, trends.genre_revenue_by_year], ids=lambda f: f.__name__)
def test_lines_are_summed_per_track_first(spark, report):
    store = Store.from_frames(**{t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in ROWS.items() if t in SCHEMAS})
    assert "Aggregate [track_id" in report(store)._jdf.queryExecution().optimizedPlan().toString()
