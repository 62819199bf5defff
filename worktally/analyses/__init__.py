"""Portfolio analyses beyond the daily reports, implemented as DataFrame transformations."""
