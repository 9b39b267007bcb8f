"""Enrich a stream of quotes from a static contact lookup table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from leadline.operators.contacts import (
    contact_records,
    contact_writes,
    get_current_contacts,
)
from leadline.operators.leads import (
    USER,
    key_contacts_by_user,
    quote_records,
    filter_user_quotes,
)
from leadline.operators.lookup import lookup_join, prefilter_by_keys
from leadline.operators.requests import to_enriched_log
from leadline.operators.validation import drop_decoded_payloads, union_logs
from leadline.session import cached, checkpoint, materialize_as_table
from leadline.streaming.lead_job import BEFORE_FIRST_BATCH, LeadJob


@dataclass(kw_only=True)
class FixedLookupLeads(LeadJob):
    """Publishes a request for every quote whose user was a contact when the job started."""

    def writers(self) -> dict[str, DataStreamWriter]:
        contacts = self._load_contacts()

        def enrich_batch(records: DataFrame, batch_id: int) -> None:
            with cached(records):
                self.validate(records, batch_id)
                quotes = filter_user_quotes(records)
                lookup_df = prefilter_by_keys(contacts, quotes, USER, "keep_all")
                self.output.publish(
                    to_enriched_log(lookup_join(quotes, lookup_df, USER)), batch_id
                )

        stream = union_logs(quotes=quote_records(self.quotes.stream(self.spark)))
        stream = drop_decoded_payloads(stream).drop("ts", "sent_at", "event_id")
        return {"leads": stream.writeStream.foreachBatch(enrich_batch)}

    def _load_contacts(self) -> DataFrame:
        changelog = union_logs(contacts=contact_records(self.contacts.read(self.spark)))
        records = checkpoint(drop_decoded_payloads(changelog).drop("ts", "sent_at"))
        self.validate(records, BEFORE_FIRST_BATCH)
        return materialize_as_table(
            key_contacts_by_user(get_current_contacts(contact_writes(records)))
        )
