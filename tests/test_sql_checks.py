"""Each job equals its SQL statement on the stored tables (small and odd)."""

from __future__ import annotations

import os

import pytest
from compare import assert_matches

from reelpulse.plans import (flagship, flagship_sql, mention_reports, message_jobs, messages_sql,
                             post_reports, reports_sql, serving_jobs, serving_sql)

CHECKS = {
    "daily_mentions": (mention_reports.daily_mentions, flagship_sql.DAILY_MENTIONS_SQL),
    "tag_mentions": (mention_reports.tag_mentions, flagship_sql.TAG_MENTIONS_SQL),
    "title_series": (flagship.title_series, flagship_sql.TITLE_SERIES_SQL),
    "catalog_daily_metrics": (mention_reports.catalog_daily_metrics,
                              reports_sql.CATALOG_DAILY_METRICS_SQL),
    "top_titles_daily": (mention_reports.top_titles_daily, reports_sql.TOP_TITLES_DAILY_SQL),
    "rolling_mentions_7d": (mention_reports.rolling_mentions_7d,
                            reports_sql.ROLLING_MENTIONS_7D_SQL),
    "mention_share_daily": (mention_reports.mention_share_daily,
                            reports_sql.MENTION_SHARE_DAILY_SQL),
    "vote_gain_vs_mentions": (mention_reports.vote_gain_vs_mentions,
                              reports_sql.VOTE_GAIN_VS_MENTIONS_SQL),
    "mention_vote_regression": (mention_reports.mention_vote_regression,
                                reports_sql.MENTION_VOTE_REGRESSION_SQL),
    "mention_correlation": (mention_reports.mention_correlation,
                            reports_sql.MENTION_CORRELATION_SQL),
    "release_window_mentions": (mention_reports.release_window_mentions,
                                reports_sql.RELEASE_WINDOW_MENTIONS_SQL),
    "untagged_share_daily": (mention_reports.untagged_share_daily,
                             reports_sql.UNTAGGED_SHARE_DAILY_SQL),
    "engagement_by_title_day": (mention_reports.engagement_by_title_day,
                                reports_sql.ENGAGEMENT_BY_TITLE_DAY_SQL),
    "top_posters_per_title": (mention_reports.top_posters_per_title,
                              reports_sql.TOP_POSTERS_PER_TITLE_SQL),
    "mentions_by_language": (mention_reports.mentions_by_language,
                             reports_sql.MENTIONS_BY_LANGUAGE_SQL),
    "retweet_table": (mention_reports.retweet_table, reports_sql.RETWEET_TABLE_SQL),
    "mentions_vs_success_latest": (flagship.mentions_vs_success_latest,
                                   reports_sql.MENTIONS_VS_SUCCESS_LATEST_SQL),
    "mentions_vs_success_legacy": (flagship.mentions_vs_success_legacy,
                                   reports_sql.MENTIONS_VS_SUCCESS_LEGACY_SQL),
    "upsert_title_days": (flagship.upsert_title_days, reports_sql.UPSERT_TITLE_DAYS_SQL),
    "catalog_churn": (mention_reports.catalog_churn, reports_sql.CATALOG_CHURN_SQL),
    "feed_overlap": (mention_reports.feed_overlap, reports_sql.FEED_OVERLAP_SQL),
    "read_snapshots": (message_jobs.read_snapshots, reports_sql.READ_SNAPSHOTS_SQL),
    "catalog_quarantine": (message_jobs.catalog_quarantine, reports_sql.CATALOG_QUARANTINE_SQL),
    "classify_messages": (message_jobs.classify_messages, messages_sql.CLASSIFY_MESSAGES_SQL),
    "delete_notices": (message_jobs.delete_notices, messages_sql.DELETE_NOTICES_SQL),
    "limit_notices": (message_jobs.limit_notices, messages_sql.LIMIT_NOTICES_SQL),
    "warning_notices": (message_jobs.warning_notices, messages_sql.WARNING_NOTICES_SQL),
    "late_status_report": (message_jobs.late_status_report, messages_sql.LATE_STATUS_REPORT_SQL),
    "publish_messages": (message_jobs.publish_messages, messages_sql.PUBLISH_MESSAGES_SQL),
    "archive_statuses": (message_jobs.archive_statuses, messages_sql.ARCHIVE_STATUSES_SQL),
    "backfill_archive": (message_jobs.backfill_archive, messages_sql.BACKFILL_ARCHIVE_SQL),
    "dedupe_posts": (post_reports.dedupe_posts, messages_sql.DEDUPE_POSTS_SQL),
    "apply_deletions": (post_reports.apply_deletions, messages_sql.APPLY_DELETIONS_SQL),
    "filter_posts": (post_reports.filter_posts, messages_sql.FILTER_POSTS_SQL),
    "post_time_quarantine": (post_reports.post_time_quarantine,
                             messages_sql.POST_TIME_QUARANTINE_SQL),
    "reply_thread_roots": (post_reports.reply_thread_roots, messages_sql.REPLY_THREAD_ROOTS_SQL),
    "mention_lag_correlation": (mention_reports.mention_lag_correlation,
                                reports_sql.MENTION_LAG_CORRELATION_SQL),
    "contested_mentions": (mention_reports.contested_mentions, serving_sql.CONTESTED_MENTIONS_SQL),
    "reconcile_title_days": (serving_jobs.reconcile_title_days, serving_sql.RECONCILE_TITLE_DAYS_SQL),
    "chart_stored_series": (serving_jobs.chart_stored_series, serving_sql.CHART_STORED_SERIES_SQL),
    "curate_status_archive": (message_jobs.curate_status_archive, serving_sql.CURATE_STATUS_ARCHIVE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_sql(spark, name, scale):
    job, sql = CHECKS[name]
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches(job(spark, data_dir), data_dir, sql)
