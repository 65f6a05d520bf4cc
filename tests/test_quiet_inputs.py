"""Jobs on a day without anything to report: empty results with the usual columns."""
import json
from datetime import datetime, timezone

import pytest

from botwatch import jobs
from botwatch.schemas import BLOCKLIST_WRITE_SCHEMA, LINE_SCHEMA, MESSAGE_SCHEMA


@pytest.fixture(scope="module", params=["no records", "one ordinary event"])
def quiet_day(spark, request, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("quiet"))
    at = datetime(2026, 3, 2, 9, tzinfo=timezone.utc)
    # A made-up event of one visitor.
    event = json.dumps({"unix_time": int(at.timestamp() * 1000), "category_id": 1000, "ip": "10.0.0.1", "type": "view"})
    messages = [(None, bytearray(event.encode()), "incoming-events", 0, 5, at, 1)] if request.param != "no records" else []
    spark.createDataFrame(messages, MESSAGE_SCHEMA).write.parquet(f"{folder}/event_messages.parquet")
    spark.createDataFrame([], LINE_SCHEMA).write.parquet(f"{folder}/event_log_files.parquet")
    spark.createDataFrame([], BLOCKLIST_WRITE_SCHEMA).write.parquet(f"{folder}/blocklist_writes.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.micro_batch_trigger_job, jobs.detector_cold_start_delay_job, jobs.landing_files_to_blocklist_job,
                                 jobs.file_events_decode_job, jobs.trailing_bot_detector_job, jobs.windowed_bot_detector_job, jobs.update_mode_job,
                                 jobs.blocklist_live_view_job, jobs.blocklist_upsert_job, jobs.click_attribution_job, jobs.early_bot_warning_job])
def test_nothing_to_report(spark, quiet_day, job):
    found = job(spark, quiet_day)
    assert "ip" in found.columns and found.count() == 0


def test_windows_of_a_single_event(spark, quiet_day):
    assert jobs.watermark_late_data_job(spark, quiet_day).count() in (0, 20)


def test_no_clicks_to_settle(spark, quiet_day):
    assert jobs.click_settlement_job(spark, quiet_day).count() == 0
