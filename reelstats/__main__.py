"""Command line: ``python -m reelstats <command> ...`` (run through spark-submit on a
cluster, which supplies the session settings).

  load        raw movie/rating/tag files -> stored tables, lookup copies, quarantine
  statistics  stored movies and ratings -> the four statistics tables
  refresh     load, then statistics, published together
  enrich      stored movies and tags -> one movie document per id
  update      one delivery of movie changes, rating and tag lines -> all stored tables and results
  upsert      keyed movie changes -> the stored movie documents
  append-tags raw tag lines -> the stored tags
  forget      erase users from all that is stored
  publish     the four statistics from one data source format to another
  report      one read-only report over a folder of input tables, written as Parquet
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from reelstats.plans import jobs, reports, upkeep
from reelstats.plans.portable import Place, publish_statistics
from reelstats.schemas import MOVIE_UPDATES, bind
from reelstats.session import build_session
from reelstats.sources.read import read_lines
from reelstats.sources.store import TableStore


def _raw(spark: SparkSession, args: argparse.Namespace):
    return (read_lines(spark, args.movies), read_lines(spark, args.ratings), read_lines(spark, args.tags))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelstats", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--movies", required=True, help="raw '^'-delimited movie lines")
        p.add_argument("--ratings", required=True, help="raw rating lines")
        p.add_argument("--tags", required=True, help="raw tag lines")
        p.add_argument("--store", required=True, help="table store root folder")
        p.add_argument("--strict", action="store_true", help="fail on any malformed line")
    p = sub.add_parser("statistics")
    p.add_argument("--store", required=True)
    p.add_argument("--zone", default="UTC")
    p = sub.add_parser("enrich")
    p.add_argument("--store", required=True)
    p = sub.add_parser("update")
    p.add_argument("--changes", required=True, help="Parquet folder of keyed movie changes")
    p.add_argument("--ratings", required=True, help="raw rating lines")
    p.add_argument("--tags", required=True, help="raw tag lines")
    p.add_argument("--delivery", required=True, help="name of the delivery; one applied before changes nothing")
    p.add_argument("--store", required=True)
    p = sub.add_parser("upsert")
    p.add_argument("--changes", required=True, help="Parquet folder of keyed movie changes")
    p.add_argument("--store", required=True)
    p = sub.add_parser("append-tags")
    p.add_argument("--tags", required=True, help="raw tag lines")
    p.add_argument("--store", required=True)
    p = sub.add_parser("forget")
    p.add_argument("--uids", required=True, help="text file or folder with one user id a line")
    p.add_argument("--store", required=True)
    p = sub.add_parser("publish")
    for end in ("source", "sink"):
        p.add_argument(f"--{end}-format", required=True)
        p.add_argument(f"--{end}-path", help="{table} stands for a table's name")
        p.add_argument(f"--{end}-option", action="append", default=[], metavar="NAME=VALUE")
    p = sub.add_parser("report")
    p.add_argument("name", help="report name, e.g. genre_leaderboard")
    p.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    p.add_argument("--out", required=True, help="output folder (Parquet)")
    args = parser.parse_args(argv)

    spark = build_session(f"reelstats-{args.command}")
    if args.command == "report":
        getattr(reports, args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
        return
    if args.command == "publish":
        source = Place(args.source_format, dict(o.split("=", 1) for o in args.source_option), args.source_path)
        sink = Place(args.sink_format, dict(o.split("=", 1) for o in args.sink_option), args.sink_path)
        publish_statistics(spark, source, sink).groupBy("result").count().show(truncate=False)
        return
    store = TableStore(spark, args.store)
    if args.command == "load":
        result = jobs.load(store, *_raw(spark, args), strict=args.strict)
    elif args.command == "refresh":
        result = jobs.full_refresh(store, *_raw(spark, args), strict=args.strict)
    elif args.command == "statistics":
        result = jobs.refresh_statistics(store, store.read("movies"), store.read("ratings"), args.zone)
    elif args.command == "update":
        lines = read_lines(spark, args.ratings), read_lines(spark, args.tags)
        changes = bind(spark.read.parquet(args.changes), MOVIE_UPDATES)
        result = upkeep.daily_update(store, changes, *lines, delivery=args.delivery).groupBy().count()
    elif args.command == "upsert":
        changes = bind(spark.read.parquet(args.changes), MOVIE_UPDATES)
        result = jobs.apply_movie_changes(store, changes).groupBy().count()
    elif args.command == "append-tags":
        result = jobs.append_tag_lines(store, read_lines(spark, args.tags)).groupBy().count()
    elif args.command == "forget":
        uids = spark.read.schema("uid bigint").option("mode", "FAILFAST").csv(args.uids)
        removed, others = upkeep.forget_users(store, uids)
        result = removed.groupBy().sum("ratings_removed", "tags_removed")
        print("\n".join(["Superseded folders of earlier runs, to be removed by hand:", *others]) if others else "All erased.")
    else:
        docs = jobs.publish_movie_documents(store, store.read("movies"), store.read("tags"))
        result = docs.groupBy().count()
    result.show(truncate=False)


if __name__ == "__main__":
    main()
