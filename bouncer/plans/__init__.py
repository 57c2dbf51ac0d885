"""Jobs: the delivery job and its policies, fail-stop, reports, data quality,
offsets and replays, landed dead letters."""
