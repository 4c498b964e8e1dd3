"""Column-level functions: strict typing of raw text, date labels and price change."""

from quotelake.functions.dates import batch_label, date_parts, partition_labels
from quotelake.functions.parsing import is_valid_quote, parse_day, parse_price, parse_whole_number

__all__ = [
    "batch_label",
    "date_parts",
    "is_valid_quote",
    "parse_day",
    "parse_price",
    "parse_whole_number",
    "partition_labels",
]
