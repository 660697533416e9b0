"""Column expressions: missing-value tokens, list text, times, numbers, paths, tokens."""

from stackmine.functions.missing import MISSING_TOKENS, is_missing, null_if_missing, present
from stackmine.functions.lists import decode_list, nonempty_list_flag, trimmed_items
from stackmine.functions.times import (ntz_as_utc, parse_utc_time, quarter_label, quarter_start,
                                       utc_wall_clock)
from stackmine.functions.numeric import clip_upper, percent, percent_round
from stackmine.functions.paths import (ancestor_dirs, extension, folder_and_ancestors,
                                       is_vendored, last_segment, parent_dir)

__all__ = [
    "MISSING_TOKENS", "is_missing", "null_if_missing", "present",
    "decode_list", "nonempty_list_flag", "trimmed_items",
    "ntz_as_utc", "parse_utc_time", "quarter_label", "quarter_start", "utc_wall_clock",
    "clip_upper", "percent", "percent_round",
    "ancestor_dirs", "extension", "folder_and_ancestors", "is_vendored", "last_segment", "parent_dir",
    
]
