"""Command-line entry points: ``python -m msgstats.plans.cli <command> ...``.

Tables are named as ``parquet:/path``, ``catalog:db.table`` or ``jdbc:<url>#<table>``
(a bare path means Parquet). The session comes from ``spark-submit`` or the
defaults of the environment, so cluster settings such as
``spark.checkpoint.dir`` apply unchanged.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return SparkSession.builder.appName("msgstats").getOrCreate()


def _lines(spark: SparkSession, path: str):
    """Delivered lines: raw text files, or a line table named with a table prefix."""
    from msgstats.sources.tables import read_lines, read_table

    if path.startswith(("parquet:", "catalog:", "jdbc:")):
        return read_table(spark, path).select("file_name", "line_no", "file_time", "value")
    return read_lines(spark, path)


def cmd_word_stats(args) -> None:
    from msgstats.operators.stats import word_stats
    from msgstats.sources.tables import read_table, write_table

    spark = _session()
    write_table(word_stats(read_table(spark, args.messages)), args.out, mode=args.mode)


def cmd_word_table(args) -> None:
    from msgstats.plans.word_table import store_word_table
    from msgstats.sources.tables import read_table

    spark = _session()
    report = store_word_table(read_table(spark, args.messages), args.out, args.mode, args.conflicts)
    if args.conflicts is None:
        for row in report.groupBy("reason").count().collect():
            print(f"{row['reason']}: {row['count']} words")


def cmd_ingest(args) -> None:
    from msgstats.plans.ingest import ingest_messages
    from msgstats.sources.tables import read_table

    from msgstats.plans.ingest import lexicon_segmenter

    spark = _session()
    segmenter = None
    if args.lexicon:
        segmenter = lexicon_segmenter(read_table(spark, args.lexicon), args.max_word_len)
    ingest_messages(
        spark, _lines(spark, args.lines), args.messages, on_invalid=args.on_invalid,
        quarantine=args.quarantine, segmenter=segmenter, partition_by_train=args.partition_by_train,
    )


def cmd_load_by_month(args) -> None:
    from msgstats.plans.loads import load_by_month

    spark = _session()
    load_by_month(spark, _lines(spark, args.lines), args.messages, args.quarantine, args.journal)


def cmd_validate(args) -> None:
    from msgstats.operators.parse import parse_lines, validate_lines
    from msgstats.sources.tables import read_table, table_exists, write_table

    spark = _session()
    stored = read_table(spark, args.messages) if table_exists(spark, args.messages) else None
    checked = validate_lines(parse_lines(_lines(spark, args.lines)), stored)
    if args.rejects_only:
        checked = checked.where("reject_reason IS NOT NULL")
    out = checked.select("file_name", "line_no", "value", "id", "reject_reason")
    write_table(out, args.out, mode=args.mode)


def cmd_upsert(args) -> None:
    from msgstats.plans.ingest import upsert_messages

    spark = _session()
    upsert_messages(spark, _lines(spark, args.lines), args.messages, args.quarantine)


def cmd_lines_to_word_table(args) -> None:
    from msgstats.plans.ingest import lines_to_word_table

    spark = _session()
    lines_to_word_table(spark, _lines(spark, args.lines), args.messages, args.words, args.quarantine)


def cmd_merge_words(args) -> None:
    from msgstats.plans.word_table import replace_word_table_with_merge

    replace_word_table_with_merge(_session(), args.messages, args.words, args.conflicts)


def cmd_export_training(args) -> None:
    from msgstats.operators.tokens import training_export
    from msgstats.sources.tables import read_table, write_table

    spark = _session()
    write_table(training_export(read_table(spark, args.messages)), args.out, mode=args.mode)


def cmd_fill(args) -> None:
    from msgstats.plans import fill
    from msgstats.sources.tables import read_table

    spark = _session()
    model = fill.load_model(spark, args.model) if args.model else None
    if args.what in ("stopwords", "clean", "keywords", "messages"):
        if not args.stopwords:
            raise SystemExit("--stopwords is needed")
        stop = read_table(spark, args.stopwords)
        step = {
            "stopwords": fill.fill_stopword_counts,
            "clean": fill.fill_clean_tokens,
            "keywords": fill.fill_keywords,
            "messages": fill.fill_message_table,
        }
        step[args.what](spark, args.messages, stop)
    elif args.what == "vectors":
        fill.fill_word_vectors(spark, args.messages)
    elif args.what == "predictions":
        fill.fill_predictions(spark, args.messages, model)
    elif args.what == "predicted-counts":
        if not args.words:
            raise SystemExit("--words is needed")
        fill.fill_predicted_counts(spark, args.messages, args.words, model)
    elif args.what == "topics":
        if not args.words:
            raise SystemExit("--words is needed")
        fill.fill_topics(spark, args.messages, args.words)
    elif args.what == "split":
        fill.fill_training_split(spark, args.messages)
    elif args.what == "words":
        if not args.words or not args.stopwords:
            raise SystemExit("--words and --stopwords are needed")
        fill.fill_word_table(spark, args.messages, args.words, read_table(spark, args.stopwords))
    elif args.what == "word-flags":
        if not args.words or not args.stopwords:
            raise SystemExit("--words and --stopwords are needed")
        fill.fill_word_flags(spark, args.words, read_table(spark, args.stopwords))


def cmd_train(args) -> None:
    from msgstats.operators.naive_bayes import train_naive_bayes
    from msgstats.plans.fill import store_model
    from msgstats.sources.tables import read_table

    spark = _session()
    store_model(train_naive_bayes(read_table(spark, args.messages)), args.out, mode=args.mode)


def cmd_stream_ingest(args) -> None:
    from msgstats.plans.fill import load_model
    from msgstats.sources.tables import read_table, table_exists
    from msgstats.streaming.ingest import IngestStreamPaths, start_ingest_stream

    spark = _session()
    paths = IngestStreamPaths(
        landing=args.landing, messages=args.messages, quarantine=args.quarantine,
        outcomes=args.outcomes, checkpoint=args.checkpoint, word_stats=args.word_stats,
    )
    stored = read_table(spark, args.stored) if args.stored and table_exists(spark, args.stored) else None
    model = load_model(spark, args.model) if args.model else None
    query = start_ingest_stream(
        spark, paths, stored, model=model, max_files_per_trigger=args.max_files_per_trigger,
        available_now=args.available_now,
    )
    query.awaitTermination()


def cmd_stream_word_stats(args) -> None:
    from msgstats.streaming.word_stats import start_word_stats_stream

    spark = _session()
    schema = spark.read.parquet(args.messages).schema
    query = start_word_stats_stream(
        spark, args.messages, schema, args.out, args.checkpoint,
        max_files_per_trigger=args.max_files_per_trigger, available_now=args.available_now,
    )
    query.awaitTermination()


def cmd_query(args) -> None:
    from msgstats.plans import jobs
    from msgstats.sources.tables import write_table

    spark = _session()
    query = getattr(jobs, args.name, None)
    if query is None or args.name.startswith("_"):
        raise SystemExit(f"unknown query {args.name!r}")
    params = dict(_parse_param(text) for text in args.param)
    write_table(query(spark, args.tables, **params), args.out, mode=args.mode)


def cmd_list(args) -> None:
    import inspect

    from msgstats.plans import jobs

    for name, func in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name == "table" or func.__module__ != jobs.__name__:
            continue
        summary = " ".join((inspect.getdoc(func) or "").split())
        print(f"{name}: {summary}")


def _parse_param(text: str) -> tuple[str, object]:
    """NAME=VALUE with VALUE read as an integer or a number when it is one."""
    name, sep, value = text.partition("=")
    if not sep or not name:
        raise SystemExit(f"expected NAME=VALUE, got {text!r}")
    for kind in (int, float):
        try:
            return name, kind(value)
        except ValueError:
            pass
    return name, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="msgstats", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("word-stats", help="word statistics of the training messages")
    p.add_argument("--messages", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--mode", default="errorifexists")
    p.set_defaults(func=cmd_word_stats)

    p = sub.add_parser("word-table", help="build and store the word table with ids")
    p.add_argument("--messages", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--mode", default="errorifexists")
    p.add_argument("--conflicts")
    p.set_defaults(func=cmd_word_table)

    p = sub.add_parser("ingest", help="validate delivered lines and append them to the message table")
    p.add_argument(
        "--lines", required=True,
        help="path of the delivered text files, or a line table such as parquet:/lake/sms_lines",
    )
    p.add_argument("--messages", required=True)
    p.add_argument("--on-invalid", default="error", choices=["error", "quarantine"])
    p.add_argument("--quarantine")
    p.add_argument("--lexicon", help="segment Han text with this lexicon table")
    p.add_argument("--max-word-len", type=int, default=4)
    p.add_argument("--partition-by-train", action="store_true", help="lay a new table out by is_train")
    p.set_defaults(func=cmd_ingest)

    p = sub.add_parser("load-by-month", help="load delivered lines month by month, each load once even when repeated")
    p.add_argument("--lines", required=True)
    p.add_argument("--messages", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--journal", required=True, help="folder that notes what each load has done")
    p.set_defaults(func=cmd_load_by_month)

    p = sub.add_parser("validate", help="check delivered lines without loading them")
    p.add_argument("--lines", required=True)
    p.add_argument("--messages", required=True, help="the message table whose ids count as existing")
    p.add_argument("--out", required=True)
    p.add_argument("--rejects-only", action="store_true")
    p.add_argument("--mode", default="errorifexists")
    p.set_defaults(func=cmd_validate)

    p = sub.add_parser("upsert", help="insert or replace delivered lines by id")
    p.add_argument("--lines", required=True)
    p.add_argument("--messages", required=True)
    p.add_argument("--quarantine", required=True)
    p.set_defaults(func=cmd_upsert)

    p = sub.add_parser("lines-to-word-table", help="ingest lines, then rebuild the word table")
    p.add_argument("--lines", required=True)
    p.add_argument("--messages", required=True)
    p.add_argument("--words", required=True)
    p.add_argument("--quarantine", required=True)
    p.set_defaults(func=cmd_lines_to_word_table)

    p = sub.add_parser("merge-words", help="add the training counts to the stored word table")
    p.add_argument("--messages", required=True)
    p.add_argument("--words", required=True)
    p.add_argument("--conflicts")
    p.set_defaults(func=cmd_merge_words)

    p = sub.add_parser("export-training", help="export id, label and stored token string of training rows")
    p.add_argument("--messages", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--mode", default="errorifexists")
    p.set_defaults(func=cmd_export_training)

    p = sub.add_parser("fill", help="fill computed columns of the stored message or word table")
    p.add_argument(
        "what",
        choices=[
            "stopwords", "clean", "keywords", "vectors", "predictions", "predicted-counts", "topics", "word-flags",
            "words", "messages", "split",
        ],
    )
    p.add_argument("--messages", required=True)
    p.add_argument("--stopwords")
    p.add_argument("--words")
    p.add_argument("--model", help="a stored naive Bayes model; trained on the fly when absent")
    p.set_defaults(func=cmd_fill)

    p = sub.add_parser("train", help="train and store the naive Bayes spam model")
    p.add_argument("--messages", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--mode", default="overwrite")
    p.set_defaults(func=cmd_train)

    p = sub.add_parser("stream-ingest", help="ingest delivered line files continuously")
    p.add_argument("--landing", required=True, help="folder (or glob) of delivered Parquet line files")
    p.add_argument("--messages", required=True, help="folder the accepted messages are appended to")
    p.add_argument("--quarantine", required=True)
    p.add_argument("--outcomes", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--word-stats", help="folder to publish the message table's word statistics in")
    p.add_argument("--stored", help="message table whose ids count as existing")
    p.add_argument("--model", help="a stored naive Bayes model to score accepted lines")
    p.add_argument("--max-files-per-trigger", type=int, default=16)
    p.add_argument("--available-now", action="store_true", help="process what has arrived, then stop")
    p.set_defaults(func=cmd_stream_ingest)

    p = sub.add_parser("stream-word-stats", help="keep word statistics of appended messages current")
    p.add_argument("--messages", required=True, help="folder (or glob) of appended message files")
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-files-per-trigger", type=int, default=16)
    p.add_argument("--available-now", action="store_true")
    p.set_defaults(func=cmd_stream_word_stats)

    p = sub.add_parser("list", help="list the queries the query command runs")
    p.set_defaults(func=cmd_list)

    p = sub.add_parser("query", help="run one query over a folder of Parquet tables and store its result")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--param", action="append", default=[], help="a job parameter, e.g. k=20 or label=0")
    p.add_argument("--out", required=True)
    p.add_argument("--mode", default="errorifexists")
    p.set_defaults(func=cmd_query)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.func(args)


if __name__ == "__main__":
    main(sys.argv[1:])
