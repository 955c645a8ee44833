"""Gold tables are replaced together, and a load that stops halfway changes nothing."""

from __future__ import annotations

import pytest

from cadenza.plans.warehouse import Warehouse
from tests.builders import warehouse


def test_a_stopped_load_leaves_the_last_version_and_a_rerun_replaces_it(spark, scratch, monkeypatch):
    wh = warehouse(spark, scratch, [{"track_id": "a"}, {"track_id": "b", "genre": "rock"}], None)
    wh.ensure_built()
    before = wh.read_gold_tables()
    written = Warehouse.write_bucketed_fact

    def stop_at_the_second_fact(self, df, table, buckets):
        if table == "fact_track_popularity":
            raise RuntimeError("stopped")
        written(self, df, table, buckets)

    wh.build_matched()
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "write_bucketed_fact", stop_at_the_second_fact)
        with pytest.raises(RuntimeError, match="stopped"):
            wh.build_gold()
    assert wh.gold_versions() == ["v00000001"]
    assert {r.track_sk for r in wh.read_gold("fact_track").collect()} == {"a", "b"}

    wh.build_gold()
    assert wh.gold_versions() == ["v00000001", "v00000002"]
    assert wh.gold_path("dim_genre").endswith("v00000002/dim_genre")
    assert before["fact_track"].count() == 2  # who read the old version still can
    joined = wh.read_gold("fact_track").join(wh.read_gold("fact_track_popularity"), "track_sk")
    assert joined.count() == 2
