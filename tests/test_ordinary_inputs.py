"""Jobs on inputs that the shared tables lack: clean dumps, empty ledgers, tables kept as folders."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest

from lexispark.operators import skew
from lexispark.operators.bins import assign_bins, bin_balance, read_staged, write_staged
from lexispark.operators.markup import Document
from lexispark.operators.records import decode_lines
from lexispark.plans import jobs

ARCHIVE = "enwiki_namespace_0.tar.gz"
LINES = "archive string, shard string, line_no long, raw string"


def line(identifier: int, name: str = "Ant", html: str | None = None, date: str = "2024-01-02T03:04:05.000001Z") -> str:
    """A made-up dump line."""
    page = html or (f'<html><head><base href="//en.example.org/wiki/"><link rel="stylesheet" '
                    f'href="/w/load.php?lang=en&amp;modules=site.styles&amp;only=styles"></head><body>{name}</body></html>')
    return json.dumps({"name": name, "identifier": identifier, "date_modified": date, "article_body": {"html": page}})


@pytest.fixture()
def folder(spark, tmp_path):
    """Writes the tables of a build, each a folder of part files, and returns their folder."""
    def write(lines: list[tuple], rules: list[tuple] = ()) -> str:
        tables = {
            "dump_lines": (lines, LINES),
            "archive_members": ([(ARCHIVE, "a_0.ndjson", 0, 10, dt.datetime(2024, 1, 1))],
                                "archive string, member string, ordinal long, size_bytes long, modified_at timestamp"),
            "ingest_ledger": ([], "archive string, shard string, done boolean, run_time double, batch_id long"),
            "lookup_requests": ([(1, dt.datetime(2024, 1, 1), "en", "ant")], "request_id long, requested_at timestamp, lang string, word string"),
            "prune_rules": (list(rules), "rule_id long, project string, lang string, mode string, action string, tag string, "
                                         "attr string, op string, value string"),
        }
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def test_clean_dump_in_folders(spark, folder):
    root = folder([(ARCHIVE, "a_0.ndjson", i, line(i)) for i in range(4)])
    assert jobs.quarantine_records(spark, root).count() == 0
    assert {r.source for r in jobs.merge_new_revisions(spark, root).collect()} == {"new"}
    assert jobs.stream_latest_revisions(spark, root).count() == 4
    assert jobs.lookup_counts_hourly(spark, root).count() == 1
    assert jobs.orphan_entries(spark, root).count() == 4


def test_dump_without_records(spark, folder):
    root = folder([(ARCHIVE, "0012", 0, "{}"), (ARCHIVE, "", 1, "x")])
    assert {r.shard for r in jobs.quarantine_records(spark, root).collect()} == {"0012", ""}
    assert jobs.record_outcomes(spark, root).count() == 0
    assert jobs.export_dictionary_text(spark, root).count() == 0
    assert jobs.stream_latest_revisions(spark, root).count() == 0


def test_a_line_is_exactly_one_object(spark):
    good = line(5)
    repeated = good[:-1] + ', "url": "a", "url": "b"}'
    # Made-up damage: text after the object, a second object, and attempts to close the array around it.
    lines = [good, repeated, f"  {good}\t", good + " junk", good + good, good + "," + good, good + "],[1", "", "[" + good + "]"]
    rows = decode_lines(spark.createDataFrame([(ARCHIVE, "s", i, t) for i, t in enumerate(lines)], LINES)).collect()
    assert [r.line_no for r in sorted(rows, key=lambda r: r.line_no) if r.error is None] == [0, 1, 2]


def test_staged_times_and_smallest_identifier(spark, tmp_path):
    low = -2 ** 63
    records = spark.createDataFrame([(ARCHIVE, i, "n", dt.datetime(2024, 1, 1, 0, 0, 0, us), "h") for i, us in ((low, 1), (low, 2), (7, 3))],
                                    "archive string, identifier long, name string, modified_at timestamp, html string")
    members = spark.createDataFrame([], "archive string, member string")
    binned = assign_bins(records, members)
    write_staged(binned, f"{tmp_path}/bins")
    assert sorted(r.modified_at.microsecond for r in read_staged(spark, f"{tmp_path}/bins").collect()) == [1, 2, 3]
    top = bin_balance(binned).first()
    assert (top.top_identifier, top.top_records) == (low, 2)


def test_pruned_pages_keep_following_text(spark, folder):
    html = '<body><div class="x">a<div class="x">b</div></div>tail<section><h4 id="Notes">n</h4>c</section>end</body>'
    rules = [(1, None, None, None, "drop", None, "class", "equals", "x"), (2, None, None, None, "drop_parent", "h4", None, None, None)]
    root = folder([(ARCHIVE, "a_0.ndjson", 0, line(1, html=html))], rules)
    assert [r.n_pruned for r in jobs.prune_elements(spark, root).collect()] == [2]
    assert [r.n_pruned for r in jobs.prune_sections(spark, root).collect()] == [1]
    build = jobs.Build(spark, root)
    left = {part: jobs.page_facts(build.latest, [part], rules=build.rules).first().pruned_html for part in ("prune_drop", "prune_drop_parent")}
    assert left["prune_drop"] == '<body>tail<section><h4 id="Notes">n</h4>c</section>end</body>'
    assert left["prune_drop_parent"] == '<body><div class="x">a<div class="x">b</div></div>tailend</body>'


def test_damaged_tags_scan_in_linear_time():
    started = time.process_time()
    Document("<a b " * 30_000)
    Document('<a b="' * 30_000)
    assert time.process_time() - started < 5


def test_hot_keys_beyond_the_broadcast_bound(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_MAX_ROWS", 1)
    big = spark.createDataFrame([("hot", i) for i in range(50)] + [("cold", 99), (None, 100)], "k string, i int")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("warm", 3)], "k string, v int")
    rows = lambda df: sorted(map(tuple, df.select("k", "i", "v").collect()), key=repr)
    assert rows(skew.skew_join(big, small, ["k"], "left", share=0.1)) == rows(big.join(small, "k", "left"))


def test_publication_gaps(spark, folder):
    """An article is listed when its newest revision fails, with the newest older one that is clean."""
    bad, day = "<html><body>no head</body></html>", "2024-01-0{}T00:00:00Z"
    made = [line(1, "old", date=day.format(1)), line(1, "shown", date=day.format(2)), line(1, "new", bad, day.format(3)),
            line(2, "never", bad, day.format(1)),
            line(3, "was bad", bad, day.format(1)), line(3, "fine", date=day.format(2)),
            # Same instant and name: the smaller page is the newest revision, and it fails.
            line(4, "tie", bad, day.format(1)), line(4, "tie", date=day.format(1))]
    root = folder([(ARCHIVE, "a_0.ndjson", i, raw) for i, raw in enumerate(made + made[:3])])
    rows = {r.identifier: (r.name, r.status, r.published_name, r.published_at and r.published_at.day)
            for r in jobs.publication_gaps(spark, root).collect()}
    assert rows == {1: ("new", "failed", "shown", 2), 2: ("never", "failed", None, None), 4: ("tie", "failed", "tie", 1)}
