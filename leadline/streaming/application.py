"""Combine the word and lead jobs into one named application that reads and writes topics."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from leadline.session import get_shared_dir
from leadline.sources.topics import Topic
from leadline.streaming.job import StreamJob
from leadline.streaming.leads import DelayedLeads
from leadline.streaming.wall_clock import WallClockLeads
from leadline.streaming.words import LongWords


def build_application_jobs(
    spark: SparkSession,
    application_id: str,
    source: Callable[[str], Topic],
    sink: Callable[[str], Topic],
    checkpoints: str | None = None,
    wall_clock: bool = False,
    **lead_settings: object,
) -> list[StreamJob]:
    """Build an application's jobs, to be run or drained together.

    ``source`` and ``sink`` resolve topics by name. ``application_id`` names the directory under
    ``checkpoints``, so restarting with the same ID resumes from the stored offsets. Leads are
    delayed in event time, or in processing time if ``wall_clock`` is set. A processing-time job
    always has timers to check, so it must be run rather than drained. ``lead_settings`` are
    forwarded to the lead job.
    """
    checkpoint_root = f"{checkpoints or get_shared_dir(spark)}/{application_id}"
    job_cls, prefix = (
        (WallClockLeads, "wall_clock") if wall_clock else (DelayedLeads, "delayed")
    )
    return [
        LongWords(
            spark=spark,
            checkpoint=f"{checkpoint_root}/long_words",
            lines=source("text_lines"),
            output=sink("long_words"),
        ),
        job_cls(
            spark=spark,
            checkpoint=f"{checkpoint_root}/{prefix}_leads",
            quotes=source("quotes_created"),
            contacts=source("contact_details"),
            output=sink("contact_requests"),
            **lead_settings,
        ),
    ]
