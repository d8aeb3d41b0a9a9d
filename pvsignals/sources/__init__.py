"""Sources and sinks: report tables, lookups, quarterly text files, datasets and signals."""

from .lookups import (bounded_broadcast, event_label_lookup, organ_class_lookup,
                      read_labels, read_organ_classes)
from .sinks import read_dataset, write_dataset, write_signals
from .tables import (KR_SCHEMAS, LOOKUP_SCHEMAS, US_SCHEMAS, conform, read_kr_tables,
                     read_table, read_tables, read_us_tables)

__all__ = [
    "KR_SCHEMAS", "LOOKUP_SCHEMAS", "US_SCHEMAS", "bounded_broadcast", "conform",
    "event_label_lookup", "organ_class_lookup", "read_dataset", "read_kr_tables",
    "read_labels", "read_organ_classes", "read_table", "read_tables", "read_us_tables",
    "write_dataset", "write_signals",
]
