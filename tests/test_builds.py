"""Archives read in place, and builds that stop and resume."""

from __future__ import annotations

import gzip
import io
import json
import os
import tarfile

from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from lexispark.operators.pages import clean_lines
from lexispark.plans import builds, jobs
from lexispark.profiles import Profile
from lexispark.sources.archives import lines_of_archives
from lexispark.tables import read_table

HEAD = '<base href="//e.org/"><link rel="stylesheet" href="/w/load.php?lang=en&amp;modules=site">'


def archive(*members: tuple[str, bytes], streams: int = 1) -> bytes:
    """A tar of ``members``, compressed as one gzip stream or as several in a row."""
    plain = io.BytesIO()
    with tarfile.open(fileobj=plain, mode="w") as tar:
        for name, body in members:
            info = tarfile.TarInfo(name)
            info.size = len(body)
            tar.addfile(info, io.BytesIO(body))
    step = -(-len(plain.getvalue()) // streams)
    return b"".join(gzip.compress(plain.getvalue()[i * step:(i + 1) * step]) for i in range(streams))


def test_archives_are_read_whole_or_not_at_all(spark):
    good = [("x_0.ndjson", "é\r\n\nlast".encode()), ("x.sha256", b"00"), ("x_1.ndjson", b"\xff1\ntwo\n")]
    files = [("whole", archive(*good)), ("streams", archive(*good, streams=3)), ("cut", archive(*good)[:-9]),
             ("text", b"no archive"), ("empty", b"")]
    got = lines_of_archives(spark.createDataFrame(files, "archive string, content binary")).collect()
    lines = {("x_0.ndjson", 0, "é\r", None), ("x_0.ndjson", 1, "", None), ("x_0.ndjson", 2, "last", None),
             ("x_1.ndjson", 0, "\\xff1", "line is not UTF-8"), ("x_1.ndjson", 1, "two", None)}
    for name in ("whole", "streams"):
        assert {tuple(r)[1:] for r in got if r.archive == name} == lines
    for name in ("cut", "text", "empty"):
        broken, = [r for r in got if r.archive == name]
        assert (broken.shard, broken.line_no, broken.raw) == (None, None, None) and broken.error.startswith("not a complete archive")


def record(identifier: int, name: str, day: int, html: str = HEAD) -> str:
    page = f'<html><head>{html}</head><section data-mw-section-id="1"><h2 id="English">English</h2><p>{name} {day}</p></section></html>'
    return json.dumps({"identifier": identifier, "name": name, "date_modified": f"2024-01-{day:02}T00:00:00Z", "article_body": {"html": page}})


def test_build_from_archives(spark, tmp_path):
    """The newest accepted revision over all files counts, a rejected one gives way to an older one."""
    first = "\n".join([record(1, "one", 3), record(2, "two", 1), record(3, "3", 5), "{}"]).encode()
    second = "\n".join([record(1, "one", 2), record(2, "two", 4, html=""), record(4, "four", 1), record(4, "fore", 1)]).encode()
    files = [(1, "enwiktionary_0_0.tar.gz", archive(("a.ndjson", first), ("a.ndjson", first))),
             (2, "enwiktionary_0_1.tar.gz", archive(("b.ndjson", second), streams=2)),
             (3, "enwiktionary_0_2.tar.gz", archive(("c.ndjson", record(1, "one", 9).encode()))[:-20]),
             (4, "enwiki_0.tar.gz", archive(("d.ndjson", record(5, "five", 1).encode())))]
    root = str(tmp_path / "tables")
    spark.createDataFrame(files, "file_id long, archive string, content binary").write.parquet(f"{root}/dump_archives.parquet")
    os.symlink(f"{data_dir('sf0.001')}/prune_rules.parquet", f"{root}/prune_rules.parquet")

    work = str(tmp_path / "stopped")
    for _ in range(2):  # one file a run; no entries before the last file is done
        assert builds.build_from_archives(spark, root, output=work, batch_bytes=1, max_batches=1).count() == 0
    built = builds.build_from_archives(spark, root, output=work, batch_bytes=1)
    assert [(r.identifier, r.name, r.modified_at.day) for r in built.orderBy("identifier").collect()] == [
        (1, "one", 3), (2, "two", 1), (4, "fore", 1)]
    entry = built.where("identifier = 2").first().entry.split("\n")
    assert entry[0] == "two" and "<p>two 1</p>" in entry[2] and entry[3:] == ["</>"]
    assert rows_of(builds.build_from_archives(spark, root, output=str(tmp_path / "once"))) == rows_of(built)

    reasons = [(r.shard, r.line_no, r.raw) for r in spark.read.parquet(f"{work}/quarantine").collect()]
    assert sorted(reasons, key=str) == sorted([("a.ndjson", 3, "{}")] * 2 + [
        ("b.ndjson", 1, record(2, "two", 4, html="")), (None, None, None)], key=str)
    assert spark.read.text(f"{work}/request-urls").count() == 1 and spark.read.parquet(f"{work}/modules").count() == 3
    finished = spark.read.parquet(f"{work}/ledger").count()
    assert rows_of(builds.build_from_archives(spark, root, output=work)) == rows_of(built)
    assert finished == 3 == spark.read.parquet(f"{work}/ledger").count()


def test_build_of_an_absent_project_is_empty(spark):
    assert builds.build_from_archives(spark, data_dir("odd"), Profile("wiki", "en")).count() == 0


def test_pending_shards_resume(spark, tmp_path):
    root = str(tmp_path / "tables")
    os.mkdir(root)
    for name in ("dump_lines", "archive_members", "prune_rules"):
        os.symlink(f"{data_dir('odd')}/{name}.parquet", f"{root}/{name}.parquet")
    # Only one shard is finished.
    read_table(spark, data_dir("odd"), "ingest_ledger").where("done").limit(1).write.parquet(f"{root}/ingest_ledger.parquet")
    pending = jobs.pending_shards(spark, root).select("archive", "shard")
    rules = jobs.Build(spark, root).rules
    accepted = clean_lines(read_table(spark, root, "dump_lines"), rules).where("status = 'ok'").join(pending, ["archive", "shard"], "left_semi")
    columns = ["archive", "shard", "line_no", "identifier", "name", "modified_at", "base_url", "module_url"]

    work = str(tmp_path / "run")
    part = builds.clean_pending_shards(spark, root, output=work, batch_bytes=1, max_batches=1)
    assert part.select("archive", "shard").distinct().count() <= 1 < pending.count()
    assert not os.path.exists(f"{work}/text") and not os.path.exists(f"{work}/quarantine")
    # A run that was stopped after it wrote its rows, but before the ledger named the batch.
    spark.read.parquet(f"{work}/cleaned/batch=1").write.partitionBy("status", "archive", "bin").parquet(f"{work}/cleaned/batch=2")
    whole = builds.clean_pending_shards(spark, root, output=work, batch_bytes=1 << 20)
    assert rows_of(whole.select(columns)) == rows_of(accepted.select(columns)) and whole.count() > 0
    bins = {tuple(r) for r in jobs.assign_bins(spark, root).select("archive", "identifier", "bin").collect()}
    assert {tuple(r) for r in whole.select("archive", "identifier", "bin").collect()} <= bins
    assert whole.where(F.col("content").contains("\n") | F.col("content").isNull()).count() == 0
    assert os.path.exists(f"{work}/text/_SUCCESS")
