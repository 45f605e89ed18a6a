"""Column expressions shared by the operators: parsing, bucketing, rounding and hashing."""

from clicklens.functions.buckets import bucket_label, half_up_ratio, in_bucket
from clicklens.functions.hashing import hash_fraction, seeded_md5
from clicklens.functions.parsing import (
    blank_to_null,
    join_ids,
    parse_action_time,
    parse_id_list,
    parse_log_date,
    split_text_list,
)

__all__ = [
    "blank_to_null",
    "bucket_label",
    "half_up_ratio",
    "hash_fraction",
    "in_bucket",
    "join_ids",
    "parse_action_time",
    "parse_id_list",
    "parse_log_date",
    "seeded_md5",
    "split_text_list",
]
