"""The command line, run in-process against Parquet folders."""

from __future__ import annotations

from msgstats.plans.cli import main
from msgstats.sources.tables import read_table


def test_ingest_word_table_and_query(spark, scratch, data_root):
    (scratch / "in").mkdir()
    (scratch / "in" / "a.tsv").write_text("1\t1\twin cash now\n2\t0\tsee you now\n", encoding="utf-8")
    main(["ingest", "--lines", str(scratch / "in"), "--messages", f"parquet:{scratch}/messages"])
    main(["word-table", "--messages", f"{scratch}/messages", "--out", f"{scratch}/words", "--conflicts", f"{scratch}/conflicts"])
    words = {r.word: (r.id, r.true_pos_num, r.true_neg_num) for r in read_table(spark, f"{scratch}/words").collect()}
    assert words == {"cash": (1, 1, 0), "now": (2, 1, 1), "see": (3, 0, 1), "win": (4, 1, 0), "you": (5, 0, 1)}
    assert read_table(spark, f"{scratch}/conflicts").count() == 0
    main(["query", "label_counts", "--tables", str(data_root / "sf0.001"), "--out", f"{scratch}/labels"])
    assert read_table(spark, f"{scratch}/labels").count() > 0


def test_train_and_fill_predictions(spark, scratch, data_root):
    source = data_root / "sf0.001" / "message_store.parquet"
    read_table(spark, str(source)).write.parquet(f"{scratch}/messages")
    main(["train", "--messages", f"{scratch}/messages", "--out", f"{scratch}/model"])
    main(["fill", "predictions", "--messages", f"{scratch}/messages", "--model", f"{scratch}/model"])
    stored = read_table(spark, f"{scratch}/messages")
    held = stored.where("is_train = 0")
    assert held.count() > 0 and held.where("predicted_label IS NULL").count() == 0


def test_merge_words_replaces_the_table(spark, scratch):
    messages = spark.createDataFrame(
        [(1, 1, 1, "Win now"), (2, 1, 0, "win later")], "id bigint, is_train int, true_label int, content string"
    )
    messages.write.parquet(f"{scratch}/messages")
    words = spark.createDataFrame(
        [(5, "now", 2, 0, 0.0)], "id bigint, word string, true_pos_num bigint, true_neg_num bigint, true_neg_pro double"
    )
    words.write.parquet(f"{scratch}/words")
    main(["merge-words", "--messages", f"{scratch}/messages", "--words", f"{scratch}/words", "--conflicts", f"{scratch}/conflicts"])
    got = {r.word: (r.id, r.true_pos_num, r.true_neg_num) for r in read_table(spark, f"{scratch}/words").collect()}
    assert got == {"now": (5, 3, 0), "Win": (6, 1, 0), "later": (7, 0, 1), "win": (8, 0, 1)}
    conflicts = read_table(spark, f"{scratch}/conflicts").collect()
    assert conflicts == []


def test_validate_writes_reasons(spark, scratch):
    (scratch / "in").mkdir()
    # Made up for the test: one good line, one repeated id, one bad label.
    (scratch / "in" / "a.tsv").write_text("1\t1\tok\n2\t0\tx\n2\t0\ty\n3\tspam\tz\n", encoding="utf-8")
    main([
        "validate", "--lines", str(scratch / "in"), "--messages", f"{scratch}/none",
        "--out", f"{scratch}/reasons", "--rejects-only",
    ])
    got = sorted((r.line_no, r.reject_reason) for r in read_table(spark, f"{scratch}/reasons").collect())
    assert got == [(2, "duplicate_id"), (3, "duplicate_id"), (4, "bad_label")]


def test_stream_commands(spark, scratch, data_root):
    import datetime as dt

    # Made up for the test: two delivered files.
    rows = [
        ("inbox/a/2026/03/01/1.tsv", 1, dt.datetime(2026, 3, 1), "1\t1\twin now"),
        ("inbox/a/2026/03/02/2.tsv", 1, dt.datetime(2026, 3, 2), "2\t0\tsee you"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, file_time timestamp, value string")
    lines.coalesce(1).write.parquet(f"{scratch}/landing")
    main([
        "stream-ingest", "--landing", f"{scratch}/landing", "--messages", f"{scratch}/messages",
        "--quarantine", f"{scratch}/rejects", "--outcomes", f"{scratch}/outcomes",
        "--checkpoint", f"{scratch}/ckpt", "--available-now",
    ])
    assert sorted(r.id for r in read_table(spark, f"{scratch}/messages").collect()) == [1, 2]
    main([
        "stream-word-stats", "--messages", f"{scratch}/messages", "--out", f"{scratch}/stats",
        "--checkpoint", f"{scratch}/ckpt2", "--available-now",
    ])
    stats = {r.word: (r.true_pos_num, r.true_neg_num) for r in read_table(spark, f"published:{scratch}/stats").collect()}
    assert stats == {"win": (1, 0), "now": (1, 0), "see": (0, 1), "you": (0, 1)}


def test_query_parameters(spark, scratch, data_root):
    main([
        "query", "top_words_per_class", "--tables", str(data_root / "sf0.001"),
        "--out", f"{scratch}/top", "--param", "k=3",
    ])
    got = read_table(spark, f"{scratch}/top").collect()
    assert max(r.word_rank for r in got) == 3 and len(got) == 6


def test_list_names_every_job(capsys):
    main(["list"])
    names = {line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert {"word_stats", "build_word_table", "near_duplicate_clusters", "spam_burst_alerts"} <= names
