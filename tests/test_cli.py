"""The command-line stage runner."""

from __future__ import annotations

from cadenza.__main__ import main
from cadenza.plans.warehouse import Warehouse


def test_cli_runs_all_stages_then_load_alone(spark, data_root, scratch, capsys):
    folder = f"{data_root}/sf0.001"
    args = ["--raw", f"{folder}/raw_tracks.parquet", "--origins", f"{folder}/artist_origins.parquet",
            "--root", f"{scratch}/lake", "--snapshot-date", "2026-05-31"]
    main(["all", *args])
    assert "passed" in capsys.readouterr().out
    main(["load", *args])
    wh = Warehouse(spark, root=f"{scratch}/lake", raw_tracks=f"{folder}/raw_tracks.parquet")
    dates = {r[0] for r in wh.read_gold("fact_track_popularity").select("snapshot_date").collect()}
    assert [d.isoformat() for d in dates] == ["2026-05-31"]
