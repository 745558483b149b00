"""DataFrame -> DataFrame operators of the waterfall and the reports."""
