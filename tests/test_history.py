"""Jobs that look back from, or ahead of, single moments; streams that resume; sets of weekdays."""

import os
import tempfile

import pytest
from shoprank.streaming import popular, recent, traffic


@pytest.mark.parametrize("job, table", [(recent.recent_items_stream, "live_events"),
                                        (traffic.request_traffic_stream, "rec_requests"),
                                        (popular.popular_now_stream, "live_events")])
def test_stream_jobs_resume_in_their_folder(spark, small_dir, job, table):
    work = os.path.join(tempfile.mkdtemp(prefix="resume-"), "work")
    first = sorted(job(spark, small_dir, work_dir=work).collect())
    batches = sorted(os.listdir(os.path.join(work, "out")))
    assert first == sorted(job(spark, small_dir, work_dir=work).collect())
    assert batches == sorted(os.listdir(os.path.join(work, "out")))
