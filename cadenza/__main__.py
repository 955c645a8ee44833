"""Run a catalogue stage from the command line (``python -m cadenza`` or spark-submit).

    python -m cadenza all --raw /landing/tracks.csv --origins /landing/artists.jsonl \
        --root /lake/catalogue

Stages: ``extract`` (bronze and the lookup worklists), ``transform`` (silver,
matched tracks, quality gate), ``load`` (gold star schema, load gate) and
``all``. Each stage reads the stored output of the one before it under
``--root``. The resulting report is printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cadenza.plans import stages
from cadenza.plans.warehouse import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cadenza", description=__doc__.split("\n\n")[0])
    parser.add_argument("stage", choices=["extract", "transform", "load", "all"])
    parser.add_argument("--raw", required=True, help="raw track lines: Parquet, or headed CSV")
    parser.add_argument("--raw-format", choices=["parquet", "csv"], default=None)
    parser.add_argument("--origins", default=None, help="artist-origin lookup (JSON Lines or Parquet)")
    parser.add_argument("--root", required=True, help="folder holding the stored layers")
    parser.add_argument("--snapshot-date", default=None, help="load date of the popularity fact")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cadenza-{args.stage}").getOrCreate()
    wh = Warehouse(spark, root=args.root, raw_tracks=args.raw, origins=args.origins,
                   snapshot_date=args.snapshot_date, raw_format=args.raw_format)
    run = {
        "extract": stages.extract_stage,
        "transform": stages.transform_stage,
        "load": stages.load_stage,
        "all": stages.full_refresh,
    }[args.stage]
    result = run(wh)
    if args.stage == "transform":
        result = wh.read_report("silver_quality")
    result.show(truncate=False, vertical=True)


if __name__ == "__main__":
    main()
