"""The unified history: one row per station and time, from the best source that has it."""

import math

import pytest

from conftest import data_folder
from pageflow.operators.clean import clean_with_ingest
from pageflow.plans import history as U
from pageflow.plans.pages import scraped_observations
from pageflow.sources.tables import read_table

MEASURES = ("temperature", "humidity", "wind_speed")


def sources(spark, d):
    landed = clean_with_ingest(read_table(spark, d, "raw_observations"))
    return landed, scraped_observations(read_table(spark, d, "weather_pages")), read_table(spark, d, "weather_archive")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_history_equals_a_plain_merge(spark, data_root, scratch, name):
    d = data_folder(data_root, name)
    order = {
        "archive": lambda r: (r.loaded_at, *(r[m] for m in MEASURES)),
        "scraped": lambda r: r.page_id,
        "landed": lambda r: (r.ingested_at, r.source_file, r.line_no),
    }
    expected = {}
    for source, rows in zip(("archive", "scraped", "landed"), reversed(sources(spark, d))):
        usable = [r for r in rows.collect() if r.station_id is not None and not any(math.isnan(r[m]) for m in MEASURES)]
        for r in sorted(usable, key=order[source]):
            expected[r.station_id, r.date] = (*(r[m] for m in MEASURES), source)
    found = U.unify_observation_history(spark, d, f"{scratch}/history-{name}").collect()
    assert len(found) == len(expected)
    assert {(r.station_id, r.date): tuple(r)[2:] for r in found} == expected
    assert len({source for *_, source in expected.values()}) == 3


def test_repeated_rows_change_nothing(spark, sf001):
    landed, scraped, archive = sources(spark, sf001)
    once = U.unify(landed, scraped, archive)
    twice = U.unify(landed.unionAll(landed), scraped, archive.unionAll(archive))
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
