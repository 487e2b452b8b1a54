"""Sources and sinks: bulk exports, delivered line feeds, the warehouse catalog and exports."""

from starmart.sources.exports import read_export, typed_businesses, typed_reviews
from starmart.sources.lines import (
    corrupt_lines, parse_business_lines, parse_review_lines, read_line_feed,
)

__all__ = ["read_export", "typed_businesses", "typed_reviews", "corrupt_lines",
           "parse_business_lines", "parse_review_lines", "read_line_feed"]
