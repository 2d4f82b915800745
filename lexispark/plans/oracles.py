"""DuckDB statements of what queries return, over the input tables registered as views.

They restate the result from the tables alone, so tests can compare each Spark job with an
independent computation. Queries that need the element tree of pages have none.
"""

from lexispark.operators import bins, ledger, lookups, quality, records, revisions, rules
from lexispark.plans import jobs

ORACLES: dict[str, str] = {
    "list_shards": ledger.LIST_SHARDS_SQL,
    "read_dump": records.READ_DUMP_SQL,
    "parse_articles": records.PARSE_ARTICLES_SQL,
    "parse_modified_times": records.PARSE_MODIFIED_TIMES_SQL,
    "filter_headwords": records.FILTER_HEADWORDS_SQL,
    "select_profile_rules": rules.SELECT_PROFILE_RULES_SQL,
    "assign_bins": bins.ASSIGN_BINS_SQL,
    "write_staged_bins": bins.WRITE_STAGED_BINS_SQL,
    "bin_balance": bins.BIN_BALANCE_SQL,
    "sample_shards": ledger.SAMPLE_SHARDS_SQL,
    "check_dump_manifest": ledger.CHECK_DUMP_MANIFEST_SQL,
    "shard_quality_report": quality.SHARD_QUALITY_REPORT_SQL,
    "replayed_lines": quality.REPLAYED_LINES_SQL,
    "latest_revisions": revisions.LATEST_REVISIONS_SQL,
    "stream_latest_revisions": revisions.STREAM_LATEST_REVISIONS_SQL,
    "revision_history": revisions.REVISION_HISTORY_SQL,
    "latest_as_of": revisions.LATEST_AS_OF_SQL,
    "changed_entries_since": revisions.CHANGED_ENTRIES_SINCE_SQL,
    "merge_new_revisions": revisions.MERGE_NEW_REVISIONS_SQL,
    "headword_collisions": quality.HEADWORD_COLLISIONS_SQL,
    "fold_lines": jobs.FOLD_LINES_SQL,
    "format_entry": jobs.FORMAT_ENTRY_SQL,
    "dictionary_lookup": lookups.DICTIONARY_LOOKUP_SQL,
    "lookup_hit_rate_daily": lookups.LOOKUP_HIT_RATE_DAILY_SQL,
    "trending_lookups": lookups.TRENDING_LOOKUPS_SQL,
    "missed_lookups_top": lookups.MISSED_LOOKUPS_TOP_SQL,
    "lookup_counts_hourly": lookups.LOOKUP_COUNTS_HOURLY_SQL,
    "pending_shards": ledger.PENDING_SHARDS_SQL,
    "ingest_progress": ledger.INGEST_PROGRESS_SQL,
    "ledger_state": ledger.LEDGER_STATE_SQL,
    "ingest_pending_records": ledger.INGEST_PENDING_RECORDS_SQL,
}
