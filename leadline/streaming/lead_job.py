"""Base class for lead jobs, defining their input topics and malformed record handling."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from leadline.operators.records import IS_MALFORMED
from leadline.operators.validation import fail_on_malformed, get_malformed_records
from leadline.session import cached
from leadline.sources.tables import Commits
from leadline.sources.topics import Topic
from leadline.streaming.job import PublishingJob

logger = logging.getLogger(__name__)

# Sentinel batch ID for writes made before streaming starts.
BEFORE_FIRST_BATCH = -1


@dataclass(kw_only=True)
class LeadJob(PublishingJob):
    """A job that produces contact requests from quotes and contacts.

    Malformed records are written to the ``quarantine`` directory, which defaults to a path under
    the checkpoint. In ``strict`` mode, the job fails on the first malformed record instead.
    """

    quotes: Topic
    contacts: Topic
    quarantine: str | None = None
    strict: bool = False

    def inputs(self) -> list[Topic]:
        return [self.quotes, self.contacts]

    @cached_property
    def quarantined(self) -> Commits:
        return Commits(self.spark, self.quarantine or f"{self.checkpoint}/quarantine")

    def validate(self, records: DataFrame, batch_id: int) -> None:
        """Reject a batch's malformed records. A valid batch creates no quarantine directory."""
        with cached(records.filter(IS_MALFORMED)) as malformed_df:
            if malformed_df.count():
                self.reject_malformed(malformed_df, batch_id)

    def reject_malformed(self, records: DataFrame, batch_id: int) -> None:
        """Quarantine malformed records from a batch known to have some, or raise in strict mode."""
        if self.strict:
            fail_on_malformed(records)
        self.quarantined.write(
            get_malformed_records(records).hint("rebalance"), batch_id
        )
        logger.warning(
            "malformed records are in %s", self.quarantined.folder(batch_id).path
        )
